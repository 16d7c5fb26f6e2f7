"""Borough keys: resolving raw zone texts, reconciling spellings, reference rows.

A raw zone text resolves to a borough key in three steps: normalise it
(:func:`hidrored.functions.text.normalize_text`); when the result is a known
alias, replace it by the alias target; the key is *known* when it is a
borough of the ``boroughs`` table. Null, empty and other texts are unknown.

The borough and alias tables are reference data that does not grow with the
network, but their size is still checked: up to ``MAX_LOOKUP_ROWS`` entries
the lookup is compiled into a literal map inside the expression (no join, no
shuffle, stays in whole-stage code generation); beyond that it falls back to
an ordinary join that Spark plans by size.

Aggregating jobs first aggregate by the *raw* text (a partial aggregate on
every partition, so a hot borough costs nothing extra) and resolve only the
few distinct raw texts afterwards.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hidrored.functions.text import normalize_text

log = logging.getLogger(__name__)

MAX_LOOKUP_ROWS = 2_000
# Distinct raw zone texts resolved once for a per-row lookup: up to
# MAP_SPELLINGS as a literal map in the expression, up to MAX_SPELLINGS as a
# broadcast table, beyond that the per-row rewrite.
MAP_SPELLINGS = 2_000
MAX_SPELLINGS = 50_000


class ReferenceKeyError(ValueError):
    """A reference table breaks its key rule."""


def _bounded_collect(df: DataFrame, limit: int) -> list | None:
    rows = df.limit(limit + 1).collect()
    return None if len(rows) > limit else rows


@dataclass
class ZoneResolver:
    """Maps raw zone texts to borough keys."""

    boroughs: DataFrame          # needs column alcaldia
    aliases: DataFrame           # needs columns alias, alcaldia
    max_rows: int = MAX_LOOKUP_ROWS

    def __post_init__(self) -> None:
        b_rows = _bounded_collect(self.boroughs.select("alcaldia").where(F.col("alcaldia").isNotNull()),
                                  self.max_rows)
        a_rows = _bounded_collect(self.aliases.select("alias", "alcaldia")
                                  .where(F.col("alias").isNotNull()), self.max_rows)
        self.small = b_rows is not None and a_rows is not None
        if self.small:
            known = {r["alcaldia"] for r in b_rows}
            self.known_keys = sorted(known)
            alias_target = {r["alias"]: r["alcaldia"] for r in a_rows}
            self.alias_target = alias_target
            resolved = {k: k for k in known if k not in alias_target}
            for alias, target in alias_target.items():
                if target in known:
                    resolved[alias] = target
            self.resolved = resolved
        else:
            log.warning("zone lookup larger than %d rows; resolving by join", self.max_rows)

    # -- lookups -------------------------------------------------------
    @staticmethod
    def _map_lit(mapping: dict[str, str]) -> Column:
        if not mapping:
            return F.create_map().cast("map<string,string>")
        items = sorted(mapping.items())
        return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in items))

    def _lookup_table(self) -> DataFrame:
        """(spelling, key) for every spelling that resolves to a known borough."""
        b = self.boroughs.select(F.col("alcaldia").alias("key")).where(F.col("key").isNotNull())
        a = self.aliases.select(F.col("alias").alias("spelling"), F.col("alcaldia").alias("key"))
        via_alias = a.join(b, "key", "left_semi")
        direct = (b.withColumn("spelling", F.col("key"))
                   .join(a.select("spelling"), "spelling", "left_anti"))
        return direct.select("spelling", "key").unionByName(via_alias.select("spelling", "key"))

    def with_key(self, df: DataFrame, raw_col: str = "alcaldia", out_col: str = "zona",
                 normalized_col: str | None = None) -> DataFrame:
        """Add ``out_col``: the borough key of ``raw_col``, null when unknown."""
        norm = normalize_text(F.col(raw_col))
        if normalized_col:
            df = df.withColumn(normalized_col, norm)
            norm = F.col(normalized_col)
        if self.small:
            return df.withColumn(out_col, F.try_element_at(self._map_lit(self.resolved), norm))
        tmp = "__spelling"
        lookup = self._lookup_table().withColumnRenamed("key", out_col)
        return (df.withColumn(tmp, norm)
                  .join(lookup.withColumnRenamed("spelling", tmp), tmp, "left")
                  .drop(tmp))

    def with_key_by_spelling(self, df: DataFrame, raw_col: str = "alcaldia",
                             out_col: str = "zona", spellings_from: DataFrame | None = None,
                             max_spellings: int = MAX_SPELLINGS) -> DataFrame:
        """Like :meth:`with_key`, but normalise each distinct raw text once.

        One aggregate over the raw column of ``spellings_from`` (default
        ``df``; partial on every partition) gathers the distinct spellings.
        When there are at most ``max_spellings`` they are resolved with the
        same column expression and collected, and every row of ``df`` then
        does a hash lookup of its raw text (a literal map, or a broadcast
        table above ``MAP_SPELLINGS``) instead of running the accent and
        white-space rewrites. With more than ``max_spellings`` it falls back
        to the per-row expression.
        """
        if not self.small:
            return self.with_key(df, raw_col, out_col)
        source = df if spellings_from is None else spellings_from
        texts = source.select(F.col(raw_col).alias("__raw")).where(F.col("__raw").isNotNull()).distinct()
        resolved = _bounded_collect(self.with_key(texts, "__raw", "__key"), max_spellings)
        if resolved is None:
            return self.with_key(df, raw_col, out_col)
        mapping = {r["__raw"]: r["__key"] for r in resolved if r["__key"] is not None}
        if len(mapping) <= MAP_SPELLINGS:
            return df.withColumn(out_col, F.try_element_at(self._map_lit(mapping), F.col(raw_col)))
        table = df.sparkSession.createDataFrame(sorted(mapping.items()),
                                                f"__raw string, {out_col} string")
        return (df.join(F.broadcast(table), F.col(raw_col) == F.col("__raw"), "left")
                  .drop("__raw"))

    def known_groups(self, grouped: DataFrame, raw_col: str = "alcaldia", out_col: str = "zona",
                     count_col: str = "n") -> DataFrame:
        """Resolve the raw texts of an aggregate by raw text and keep the known ones.

        ``count_col`` is a row count of the aggregate (always >= 1). The
        keep-condition reads it together with the key, as one CASE that
        cannot be split, so Catalyst keeps the filter above the aggregation
        instead of pushing the normalisation down to every input row: each
        distinct spelling is normalised once.
        """
        keyed = self.with_key(grouped, raw_col, out_col)
        n = F.col(count_col)
        keep = F.when(F.col(out_col).isNull(), n < 0).otherwise(n > 0)
        return keyed.where(keep)

    def spelling_via(self, df: DataFrame, spelling_col: str) -> DataFrame:
        """For normalised spellings: (alcaldia, via) by exact borough, else alias, else null."""
        s = F.col(spelling_col)
        if self.small:
            known = self._map_lit({k: k for k in self.known_keys})
            alias = self._map_lit(self.alias_target)
            exact = F.try_element_at(known, s)
            via_alias = F.try_element_at(alias, s)
            return df.select(
                "*",
                F.coalesce(exact, via_alias).alias("alcaldia"),
                F.when(exact.isNotNull(), F.lit("exacta"))
                 .when(via_alias.isNotNull(), F.lit("alias")).alias("via"),
            )
        b = self.boroughs.select(F.col("alcaldia").alias("__exact"))
        a = self.aliases.select(F.col("alias").alias("__alias"), F.col("alcaldia").alias("__target"))
        joined = (df.join(b, s == F.col("__exact"), "left")
                    .join(a, s == F.col("__alias"), "left"))
        return joined.select(
            *df.columns,
            F.coalesce("__exact", "__target").alias("alcaldia"),
            F.when(F.col("__exact").isNotNull(), F.lit("exacta"))
             .when(F.col("__target").isNotNull(), F.lit("alias")).alias("via"),
        )


def check_unique(df: DataFrame, key: str, what: str) -> None:
    """Raise when a non-null value of ``key`` occurs twice."""
    dup = (df.groupBy(key).count().where(F.col("count") > 1)
             .where(F.col(key).isNotNull()).limit(5).collect())
    if dup:
        raise ReferenceKeyError(f"{what}: repeated key values {[r[key] for r in dup]}")


def normalize_zone_names(readings: DataFrame, reports: DataFrame) -> DataFrame:
    """One row per distinct non-null raw zone text of both feeds.

    Columns: crudo (the raw text), normalizada, filas (rows of both tables).
    The text is counted first and normalised afterwards, so the string work
    runs once per distinct spelling instead of once per reading.
    """
    raw = (readings.select(F.col("alcaldia").alias("crudo"))
                   .unionByName(reports.select(F.col("alcaldia").alias("crudo")))
                   .where(F.col("crudo").isNotNull()))
    counted = raw.groupBy("crudo").agg(F.count(F.lit(1)).alias("filas"))
    return counted.select("crudo", normalize_text(F.col("crudo")).alias("normalizada"), "filas")


def reconcile_zone_keys(resolver: ZoneResolver, readings: DataFrame, reports: DataFrame,
                        census: DataFrame) -> DataFrame:
    """One row per distinct normalised spelling in readings, reports and census.

    Columns: ortografia, alcaldia (borough key by exact match, else by alias,
    else null), via (``exacta``, ``alias`` or null), filas.
    """
    def raw_counts(df: DataFrame) -> DataFrame:
        return (df.where(F.col("alcaldia").isNotNull())
                  .groupBy("alcaldia").agg(F.count(F.lit(1)).alias("filas")))

    raw = raw_counts(readings).unionByName(raw_counts(reports)).unionByName(raw_counts(census))
    spellings = (raw.select(normalize_text(F.col("alcaldia")).alias("ortografia"), "filas")
                    .groupBy("ortografia").agg(F.sum("filas").cast("long").alias("filas")))
    out = resolver.spelling_via(spellings, "ortografia")
    return out.select("ortografia", "alcaldia", "via", "filas")


def clean_demographics(resolver: ZoneResolver, census: DataFrame) -> DataFrame:
    """One row per census row: census_alcaldia, alcaldia (key or null), poblacion."""
    keyed = resolver.with_key(census.select("alcaldia", "poblacion"), "alcaldia", "zona")
    return keyed.select(F.col("alcaldia").alias("census_alcaldia"),
                        F.col("zona").alias("alcaldia"), "poblacion")


def zone_reference(resolver: ZoneResolver, boroughs: DataFrame, census: DataFrame,
                   aliases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reference row per borough with its matched census population.

    Fails when a borough key repeats or two census rows resolve to one key.
    Returns (reference, unmatched) where unmatched lists census spellings and
    alias targets that reach no borough.
    """
    check_unique(boroughs, "alcaldia", "boroughs")
    demo = clean_demographics(resolver, census)
    check_unique(demo.where(F.col("alcaldia").isNotNull()), "alcaldia", "census by zone key")
    ref = (boroughs.select("alcaldia", "superficie_km2", "vocacion_principal")
                   .join(demo.where(F.col("alcaldia").isNotNull()), "alcaldia", "left")
                   .select("alcaldia", "superficie_km2", "vocacion_principal",
                           "poblacion", "census_alcaldia"))
    b_keys = boroughs.select("alcaldia")
    census_unmatched = (demo.where(F.col("alcaldia").isNull())
                            .select(F.lit("census").alias("tabla"),
                                    F.col("census_alcaldia").alias("valor")))
    alias_unmatched = (aliases.join(b_keys, "alcaldia", "left_anti")
                              .select(F.lit("zone_aliases").alias("tabla"),
                                      F.col("alias").alias("valor")))
    return ref, census_unmatched.unionByName(alias_unmatched)


def population_by_zone(resolver: ZoneResolver, census: DataFrame) -> DataFrame:
    """(alcaldia, poblacion) for census rows whose zone key is known."""
    return (clean_demographics(resolver, census)
            .where(F.col("alcaldia").isNotNull())
            .select("alcaldia", "poblacion"))
