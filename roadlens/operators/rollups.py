"""Per-accident roll-ups of the child tables: vehicles and victims.

Both aggregate before any join to the accident table, so joining never multiplies child rows, and both use plain
grouped aggregates that combine map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.text import SENTINEL, clean_text
from roadlens.operators.dimensions import Dimension
from roadlens.operators.recode import recode
from roadlens.schemas import KEY

# Severity classes of the victim dictionary, in published order, with their output column names.
SEVERITY_CLASSES = [
    ("SEMINFO", "seminfo"),
    ("ILESA", "ilesa"),
    ("LEVE", "leve"),
    ("MODERADA", "moderada"),
    ("GRAVE", "grave"),
    ("FATAL", "fatal"),
]
SEVERITY_COLUMNS = [c for _, c in SEVERITY_CLASSES]


def closed(df: DataFrame) -> DataFrame:
    return df.filter(F.col("cod_status") == F.lit("F"))


def vehicle_groups(vehicle: DataFrame, dictionary: Dimension | DataFrame, out: str = "group") -> DataFrame:
    """Closed vehicle rows with a standardised, recoded group.

    Null or '' groups are dropped before normalising, so a whitespace-only group survives as ''. The group is
    upper-cased, stripped of outer Unicode whitespace and recoded by the 'veiculo' domain (misses keep their text).
    """
    g = F.col("desc_grupo_veic_concessionaria")
    kept = closed(vehicle).filter(g.isNotNull() & (g != F.lit("")))
    normalised = kept.select(*KEY, clean_text(g).alias("__group"))
    return recode(normalised, "__group", dictionary, "veiculo", out).drop("__group")


def vehicle_summary(groups: DataFrame, group: str = "group") -> DataFrame:
    """Per key: 'GROUP=n' tokens in code-point order of GROUP joined by '|', and the vehicle count.

    Counting (key, group) first bounds what is collected per key by the number of distinct groups, not vehicles.
    Tokens are ordered on the group itself, not the finished token, so 'CARRETINHA=1' precedes
    'CARRETINHA REBOQUE=2'.
    """
    counts = groups.groupBy(*KEY, group).agg(F.count(F.lit(1)).alias("n"))
    packed = counts.groupBy(*KEY).agg(
        F.array_sort(F.collect_list(F.struct(F.col(group).alias("g"), F.col("n")))).alias("__tokens"),
        F.sum("n").alias("vehicle_count"),
    )
    text = F.array_join(F.transform("__tokens", lambda t: F.concat(t["g"], F.lit("="), t["n"].cast("string"))), "|")
    return packed.select(*KEY, text.alias("vehicles"), F.col("vehicle_count").cast("long"))


def victim_classes(victim: DataFrame, dictionary: Dimension | DataFrame, out: str = "severity") -> DataFrame:
    """Closed victim rows with their severity class; null or unmapped codes get a null class."""
    rows = closed(victim).select(*KEY, "cod_situacao")
    return recode(rows, F.col("cod_situacao").cast("string"), dictionary, "vitima", out, on_miss="null")


def injured(leve="leve", moderada="moderada", grave="grave"):
    return F.col(leve) + F.col(moderada) + F.col(grave)


def category(fatal="fatal", injured_col="injured"):
    """Accident category from its fatality and injured counts."""
    return (F.when(F.col(fatal) > 0, F.lit("ACIDENTE FATAL"))
            .when(F.col(injured_col) > 0, F.lit("ACIDENTE COM FERIDOS"))
            .otherwise(F.lit("ACIDENTE SEM VITIMAS")))


def victim_counts(classes: DataFrame, severity: str = "severity") -> DataFrame:
    """Per key: six severity counts (0 when absent), injured total and accident category."""
    aggs = [F.count_if(F.col(severity) == F.lit(cls)).alias(name) for cls, name in SEVERITY_CLASSES]
    counts = classes.groupBy(*KEY).agg(*aggs)
    return (counts.withColumn("injured", injured())
            .withColumn("category", category()))


def attach_rollups(accidents: DataFrame, vehicles: DataFrame, victims: DataFrame) -> DataFrame:
    """Left-join the vehicle summary and victim counts; accidents without children keep zero counts.

    ``vehicles`` is the sentinel for accidents without a kept vehicle row.
    """
    v = vehicles.select(*KEY, "vehicles")
    out = accidents.join(v, KEY, "left").join(victims.drop("injured", "category"), KEY, "left")
    out = out.withColumn("vehicles", F.coalesce(F.col("vehicles"), F.lit(SENTINEL)))
    out = out.withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in SEVERITY_COLUMNS})
    return out.withColumn("injured", injured()).withColumn("category", category())
