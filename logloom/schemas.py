"""Schemas and column lists shared by readers, operators and writers."""

from __future__ import annotations

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Header line of a visit export, as its producers write it.
VISIT_HEADER = (
    "clientIpAddress;domainName;remoteUser;monthDate;request;httpStatusCode;bytesSent;referer;userAgent"
)

# The nine visit fields in file order and their types.
VISIT_FIELDS = [
    "client_ip", "domain", "remote_user", "period", "url",
    "status", "bytes_sent", "referer", "user_agent",
]
VISIT_TYPES = {f: "string" for f in VISIT_FIELDS} | {"status": "int", "bytes_sent": "bigint"}

VISIT_SCHEMA = StructType(
    [StructField("file_name", StringType()), StructField("row_no", IntegerType())]
    + [
        StructField(f, {"string": StringType(), "int": IntegerType(), "bigint": LongType()}[VISIT_TYPES[f]])
        for f in VISIT_FIELDS
    ]
)

# A parsed access-log line.
PARSED_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("client_ip", StringType()),
        StructField("domain", StringType()),
        StructField("remote_user", StringType()),
        StructField("log_ts", TimestampType()),
        StructField("request", StringType()),
        StructField("status", IntegerType()),
        StructField("bytes_sent", LongType()),
        StructField("referer", StringType()),
        StructField("user_agent", StringType()),
    ]
)

# A prepared (monthly or daily) visit row keyed by its source line.
PREPARED_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("client_ip", StringType()),
        StructField("domain", StringType()),
        StructField("remote_user", StringType()),
        StructField("period", StringType()),
        StructField("url", StringType()),
        StructField("status", IntegerType()),
        StructField("bytes_sent", LongType()),
        StructField("referer", StringType()),
        StructField("user_agent", StringType()),
    ]
)

# Header text of the light visit export (written with ';' above ',' rows).
LIGHT_HEADER = "clientIpAddress;domainName;date;url"
LIGHT_COLUMNS = ["client_ip", "domain", "date", "url"]
LIGHT_SCHEMA = StructType([StructField(c, StringType()) for c in LIGHT_COLUMNS])

# Occupancy report columns in report order; niv_occ and voie arrive as integers.
OCCUPANCY_COLUMNS = (
    "nom_nat_a nom_nat_b nomprod nom_tit nom_a nom_b gtr troncon cable paire niv_occ voie lien "
    "topologie typ_topologie protection domaine etat entite_sup typ_eqptl_a typ_eqptl_b atm commut "
    "oinis ip ll_bd mobile obs owf rtge trans xdsl autres clp typ_clp cat cdfonctint typ_lien "
    "typ_reseau_lien typ_dico_a typ_dico_b client_dico_a client_dico_b ref_article lib_article "
    "typ_client etat_comm idelem_clp"
).split()
OCCUPANCY_KEY = ["troncon", "cable", "paire", "niv_occ", "voie", "lien"]
OCCUPANCY_VERSION = "maj_ts"

# Cable-section table: the eight section columns of the element warehouse.
SECTION_COLUMNS = [
    "cable", "troncon", "agla_troncon", "sitea_troncon", "pointa_troncon",
    "aglb_troncon", "siteb_troncon", "pointb_troncon",
]
SECTION_KEY = ["cable", "troncon"]

# The thirteen element columns of the cable-element extract.
ELEMENT_COLUMNS = [
    "troncon", "cable", "cdmephy", "idelem_clp", "typ_clp", "cdcanal1", "cdcanal2",
    "agla_clp", "sitea_clp", "pointa_clp", "aglb_clp", "siteb_clp", "pointb_clp",
]

PROFILE_SCHEMA_DDL = (
    "op_id STRING, op STRING, ns STRING, ts TIMESTAMP, millis BIGINT, nreturned BIGINT, "
    "nscanned BIGINT, query STRING, updateobj STRING, "
    "lock_stats STRUCT<time_acquiring_micros: STRUCT<r: BIGINT, w: BIGINT>>"
)
