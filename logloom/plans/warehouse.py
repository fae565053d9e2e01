"""Reports over the link warehouse: what occupies the cables, and what a cut would hit.

The warehouse knows cable elements, which link version occupies which element,
the links themselves, their service families, DSL lines and repair guarantees.
Rows that were loaded again count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.text import strip_blanks
from logloom.plans.inventory import DEFAULT_EXTRACTS
from logloom.schemas import OCCUPANCY_COLUMNS, OCCUPANCY_VERSION
from logloom.session import ensure_checkpoint_dir
from logloom.sinks.tables import run_sql
from logloom.sources.tables import read_table

#: Report columns that say whether a link has a service of this family.
FAMILIES = ["atm", "commut", "oinis", "ip", "ll_bd", "mobile", "obs", "owf", "rtge", "trans", "xdsl"]
LOADED = "charge_ts"
#: Columns that a link brings into the report under their own names.
LINK_COLUMNS = [c for c in DEFAULT_EXTRACTS["link_impacts"][1] if c not in ("idvrsass", "gtr")]


def _loaded_once(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A warehouse table without repeated loads, and with the time of the last one."""
    table, columns = DEFAULT_EXTRACTS[name]
    return read_table(spark, data_dir, table).groupBy(*columns).agg(F.max(LOADED).alias(LOADED))


def links_with_services(links: DataFrame, families: DataFrame, dsl_lines: DataFrame, guarantees: DataFrame) -> DataFrame:
    """One row for each link version, with a flag (`O` or NULL) for each service family and its guarantee.

    A DSL line counts as XDSL if its category is that of the link. A link
    without a guarantee of its own has one row for each that is known of it.
    All of this is joined while there is one row for each link, before links
    meet the many elements that they occupy.
    """
    family = F.lower("famille")
    flags = [F.max(F.when(family == f, "O")).alias(f) for f in FAMILIES]
    others = F.max(F.when(~family.isin(FAMILIES), "O")).alias("autres")
    services = families.groupBy(F.col("idglobal").alias("lien")).agg(*flags, others)
    lines = dsl_lines.where("nd IS NOT NULL").select(F.col("nd").alias("lien"), "cat", F.lit("O").alias("line")).distinct()
    known = guarantees.where("gtr IS NOT NULL").select(F.col("numpres").alias("lien"), F.col("gtr").alias("known_gtr")).distinct()
    missing = links.where("gtr IS NULL").join(known, "lien", "left").withColumn("gtr", F.col("known_gtr")).drop("known_gtr")
    found = links.where("gtr IS NOT NULL").unionByName(missing).join(services, "lien", "left").join(lines, ["lien", "cat"], "left")
    return found.withColumn("xdsl", F.coalesce("xdsl", "line")).drop("line")


def occupancy_report(elements: DataFrame, occupations: DataFrame, links: DataFrame) -> DataFrame:
    """The 48 report columns and the time of the last change, one row for each occupation of a known element.

    An occupation without a link, or with an unknown one, has NULL in the
    link's columns. Section and cable codes are stripped, so that they can be
    keys. The element's id is its name; its first channel is its pair.
    """
    sections = [strip_blanks(F.col(c)).alias(c) for c in ("troncon", "cable")]
    elements = elements.select(*sections, F.col("cdcanal1").alias("paire"), "typ_clp", "idelem_clp", F.col("idelem_clp").alias("clp")).distinct()
    occupied = occupations.select(F.col("idsupport").alias("idelem_clp"), F.col("idvrssupte").alias("idvrsass"), "niv_occ", "voie", F.col(LOADED).alias("occupied"))
    found = occupied.join(elements, "idelem_clp").join(links, "idvrsass", "left")
    return found.select(*OCCUPANCY_COLUMNS, F.greatest("occupied", LOADED).alias(OCCUPANCY_VERSION))


def build_occupancy_report(spark: SparkSession, data_dir: str, sql: str | None = None, sql_path: str | None = None) -> DataFrame:
    """The section occupancy report from all warehouse tables, as `reload_occupancy_into` loads it.

    Other report SQL may be given as text or as a UTF-8 file. It sees the
    tables, each without repeated loads, as views named `<table>_extract`.
    """
    tables = {name: _loaded_once(spark, data_dir, name) for name in ("link_impacts", "link_ids", "dsl_references", "service_guarantees", "cable_occupations")}
    elements = read_table(spark, data_dir, "cable_elements")
    if sql or sql_path:
        views = {f"{name}_extract": table for name, table in (tables | {"cable_elements": elements.distinct()}).items()}
        return run_sql(spark, sql, sql_path, views=views)
    links = links_with_services(*(tables[n] for n in ("link_impacts", "link_ids", "dsl_references", "service_guarantees")))
    return occupancy_report(elements, tables["cable_occupations"], links)


def section_outage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a cut of each cable section would hit, worst first.

    For each section: its links, those of them that no row calls protected,
    its clients and its repair guarantees. Links and clients are first brought
    down to one row each, so a section that carries very many of them is
    counted by several tasks.
    """
    ensure_checkpoint_dir(spark)
    section = ["troncon", "cable"]
    report = build_occupancy_report(spark, data_dir).where("troncon IS NOT NULL AND cable IS NOT NULL")
    protected = F.max(F.coalesce(F.col("protection") == "OUI", F.lit(False))).alias("protected")
    facts = report.groupBy(*section, "lien", "nom_tit", "gtr").agg(protected).checkpoint()
    links = facts.groupBy(*section, "lien").agg(F.max("protected").alias("protected")).groupBy(*section)
    links = links.agg(F.count("lien").alias("links"), F.count_if(F.col("lien").isNotNull() & ~F.col("protected")).alias("unprotected_links"))
    clients = facts.select(*section, "nom_tit").distinct().groupBy(*section).agg(F.count("nom_tit").alias("clients"))
    # There are few kinds of guarantee, so a set of them is small.
    guarantees = facts.groupBy(*section).agg(F.sort_array(F.collect_set("gtr")).alias("guarantees"))
    found = links.join(clients, section).join(guarantees, section)
    return found.select(*section, "links", "unprotected_links", "clients", "guarantees").orderBy(F.desc("unprotected_links"), F.desc("links"), *section)


def section_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many elements of each cable section and medium are occupied and free, fullest first.

    An element is occupied once, however many links it carries.
    """
    elements = read_table(spark, data_dir, "cable_elements").where("troncon IS NOT NULL")
    elements = elements.select(*[strip_blanks(F.col(c)).alias(c) for c in ("troncon", "cable")], F.col("cdmephy").alias("medium"), "idelem_clp").distinct()
    taken = read_table(spark, data_dir, "cable_occupations").where("idvrssupte IS NOT NULL").select(F.col("idsupport").alias("idelem_clp"), F.lit(1).alias("taken")).distinct()
    counts = elements.join(taken, "idelem_clp", "left").groupBy("troncon", "cable", "medium").agg(F.count("*").alias("elements"), F.count("taken").alias("occupied"))
    return counts.select("*", (F.col("elements") - F.col("occupied")).alias("free"), (F.col("occupied") / F.col("elements")).alias("occupancy")).orderBy(F.desc("occupancy"))


# Reference SQL (DuckDB dialect) over the source tables.

_STRIPPED = r"regexp_replace({0}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
_FLAG = "(SELECT 'O' FROM link_ids i WHERE i.idglobal = l.lien AND lower(i.famille) {0} LIMIT 1)"
_FAMILY_SQL = {f: _FLAG.format(f"= '{f}'") for f in FAMILIES} | {"autres": _FLAG.format(f"NOT IN {tuple(FAMILIES)}")}
_FAMILY_SQL["xdsl"] = f"coalesce({_FAMILY_SQL['xdsl']}, (SELECT 'O' FROM dsl_references d WHERE d.nd = l.lien AND d.cat = l.cat LIMIT 1))"
_OF_ELEMENT = {"troncon": "e.troncon", "cable": "e.cable", "paire": "e.cdcanal1", "clp": "e.idelem_clp", "typ_clp": "e.typ_clp", "idelem_clp": "e.idelem_clp"}
_REPORT_SQL = {c: f"l.{c}" for c in OCCUPANCY_COLUMNS} | _OF_ELEMENT | {"niv_occ": "o.niv_occ", "voie": "o.voie"}

BUILD_OCCUPANCY_REPORT_SQL = f"""
WITH e AS (SELECT DISTINCT {_STRIPPED.format('troncon')} AS troncon, {_STRIPPED.format('cable')} AS cable, cdcanal1, typ_clp, idelem_clp FROM cable_elements),
o AS (SELECT idsupport, idvrssupte, niv_occ, voie, max(charge_ts) AS charge_ts FROM cable_occupations GROUP BY ALL),
v AS (SELECT idvrsass, gtr, {', '.join(LINK_COLUMNS)}, max(charge_ts) AS charge_ts FROM link_impacts GROUP BY ALL),
g AS (SELECT DISTINCT numpres, gtr FROM service_guarantees WHERE gtr IS NOT NULL),
l AS (SELECT l.* REPLACE (coalesce(l.gtr, g.gtr) AS gtr), {', '.join(f'{s} AS {c}' for c, s in _FAMILY_SQL.items())}
      FROM v l LEFT JOIN g ON l.gtr IS NULL AND g.numpres = l.lien)
SELECT {', '.join(f'{s} AS {c}' for c, s in _REPORT_SQL.items())}, greatest(o.charge_ts, l.charge_ts) AS maj_ts
FROM o JOIN e ON e.idelem_clp = o.idsupport LEFT JOIN l ON l.idvrsass = o.idvrssupte"""

SECTION_OUTAGE_IMPACT_SQL = f"""
WITH r AS ({BUILD_OCCUPANCY_REPORT_SQL})
SELECT troncon, cable, count(DISTINCT lien) AS links,
       count(DISTINCT lien) - count(DISTINCT lien) FILTER (protection = 'OUI') AS unprotected_links,
       count(DISTINCT nom_tit) AS clients, coalesce(list_sort(list(DISTINCT gtr) FILTER (gtr IS NOT NULL)), []) AS guarantees
FROM r WHERE troncon IS NOT NULL AND cable IS NOT NULL GROUP BY troncon, cable
ORDER BY unprotected_links DESC, links DESC, troncon, cable"""

SECTION_CAPACITY_SQL = f"""
WITH e AS (SELECT DISTINCT {_STRIPPED.format('troncon')} AS troncon, {_STRIPPED.format('cable')} AS cable, cdmephy AS medium, idelem_clp
           FROM cable_elements WHERE troncon IS NOT NULL)
SELECT troncon, cable, medium, count(*) AS elements, count(*) FILTER (taken) AS occupied, count(*) FILTER (NOT taken) AS free,
       count(*) FILTER (taken) / count(*) AS occupancy
FROM (SELECT *, idelem_clp IN (SELECT idsupport FROM cable_occupations WHERE idvrssupte IS NOT NULL) AS taken FROM e)
GROUP BY troncon, cable, medium"""
