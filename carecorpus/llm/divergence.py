"""Audit how term distributions differ between the sources of each language.

An outlier source is worth reviewing: it may be spam, templated or mislabelled. Its overused terms
help explain the difference.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from carecorpus.frames import aggregate, derive
from carecorpus.functions.sql import Sql
from carecorpus.llm.arrays import KeyGroups
from carecorpus.llm.terms import GROUP, TERM_KEY, TermCounts, count_terms
from carecorpus.storage import materialize

SHARE_SCALE = 1_000_000_000

_MIN_TILE_CELLS = 4_096
_OVER_GROUP_WINDOW = "OVER (PARTITION BY lang, source ORDER BY value DESC{})".format
_DISTANCES_SCHEMA = "lang string, source string, item string, value bigint"
_TILE_KEY = "tile_lang", "shard", "low_band", "high_band"


@dataclass(frozen=True)
class DivergenceSettings:
    """Audit settings. The last three only tune performance and do not affect results."""

    min_documents: int = 30
    added_count: int = 5
    top_terms: int = 50
    digest_bits: int = 64
    sources_per_band: int = 128
    cells_per_tile: int = 2**19

    def __post_init__(self):
        if min(vars(self).values()) < 1 or self.digest_bits > 64:
            raise ValueError(
                f"Settings must be positive, and digests at most 64 bits: {self}"
            )


def audit_sources(
    documents: DataFrame, settings: DivergenceSettings = DivergenceSettings()
) -> DataFrame:
    """Return `(lang, source, part, item, value, rank)` rows for each source of each language.

    A language's vocabulary is the V terms that occur in at least `min_documents` of its rows. For
    each source, and for the language overall, a term's smoothed share is
    1 + floor(`SHARE_SCALE` * (count + a) / (N + a * V)), where a is `added_count` and N is the total
    count of its in-vocabulary terms. All arithmetic is exact.

    - Part `pair` has one item per other source in the language. The value is the L1 distance
      between the two sources' shares, or 0 if the vocabulary is empty.
    - Part `term` lists the `top_terms` terms used by the source whose share most exceeds the
      language-wide share. The value is the excess.

    Items are ranked from 1 by descending value, with ties broken by UTF-8 byte order. A null `text`,
    `lang` or `source` is treated as empty, and other columns are ignored. Duplicate rows are all
    counted. Empty input and single-source languages produce no rows. Texts are scanned in full two
    or three times, and a task needs about 15 bytes of memory per byte of its longest text.
    """
    terms = count_terms(documents, settings.min_documents, settings.digest_bits)
    group_stats = materialize(_compute_group_stats(terms, settings), "source-groups")
    # The stats are materialized, so Spark knows their size and broadcasts them only if they are small.
    cells = derive(
        terms.counts.join(group_stats, GROUP),
        share=_scaled_share("count", "total", settings),
    )
    parts = {
        "pair": _compute_source_distances(cells, group_stats),
        "term": _find_overused_terms(cells, terms.spellings, settings),
    }
    rank_expr = f"row_number() {_OVER_GROUP_WINDOW(', item')} AS rank"
    pairs_df, overused_df = (
        df.selectExpr(*GROUP, f"'{part}' AS part", "item", "value", rank_expr)
        for part, df in parts.items()
    )
    return pairs_df.union(overused_df.filter(f"rank <= {settings.top_terms}"))


def _scaled_share(count: Sql, total: Sql, settings: DivergenceSettings) -> Sql:
    """Return SQL for a smoothed share, using decimals as bigint overflows at about 9 billion counts."""
    numerator = f"CAST({count} + {settings.added_count} AS decimal(19)) * {SHARE_SCALE}"
    return f"(1 + {numerator} div greatest({total} + {settings.added_count} * vocabulary, 1))"


def _compute_group_stats(terms: TermCounts, settings: DivergenceSettings) -> DataFrame:
    """Return each group with its term total, its language's totals and the tiling parameters."""
    totals = aggregate(terms.counts, GROUP, total="sum(count)")
    vocab_size_expr = f"count(DISTINCT {', '.join(TERM_KEY)})"
    lang_stats = aggregate(
        terms.counts, ["lang"], vocabulary=vocab_size_expr, lang_total="sum(count)"
    )
    joined_df = terms.groups.join(totals, GROUP, "left").join(
        lang_stats, "lang", "left"
    )
    cells = f"vocabulary * least(sources, {2 * settings.sources_per_band})"
    num_partitions = int(
        terms.counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    target_parallelism = f"least({num_partitions}, {cells} div {_MIN_TILE_CELLS})"
    stats_df = derive(joined_df.fillna(0), sources="count(*) OVER (PARTITION BY lang)")
    return derive(
        stats_df,
        unused_share=_scaled_share("0", "total", settings),
        bands=f"ceil(sources / {settings.sources_per_band})",
        band="pmod(xxhash64(source), bands)",
        shards=f"greatest(ceil({cells} / {settings.cells_per_tile}), {target_parallelism}, 1)",
    )


def _compute_source_distances(cells: DataFrame, group_stats: DataFrame) -> DataFrame:
    """Compute pairwise L1 distances between a language's sources, summed over size-bounded tiles.

    A tile covers one shard of a language's terms and two bands of its sources. This avoids skew
    from a dominant language or source, and avoids generating a row per term and source pair.
    """

    def replicate_to_tiles(df: DataFrame, *columns: Sql) -> DataFrame:
        return derive(df, other="explode(sequence(0L, bands - 1))").selectExpr(
            "lang AS tile_lang",
            "shard",
            "least(band, other) AS low_band",
            "greatest(band, other) AS high_band",
            "source AS name",
            *columns,
        )

    shares = replicate_to_tiles(
        derive(cells, shard="pmod(digest, shards)"), *TERM_KEY, "share"
    )
    stats_per_shard = derive(group_stats, shard="explode(sequence(0L, shards - 1))")
    sources = replicate_to_tiles(stats_per_shard, "band", "unused_share", "vocabulary")
    tiles = shares.groupBy(*_TILE_KEY).cogroup(sources.groupBy(*_TILE_KEY))
    partial_sums = tiles.applyInArrow(_compute_tile_distances, _DISTANCES_SCHEMA)
    return aggregate(partial_sums, [*GROUP, "item"], value="sum(value)")


def _compute_tile_distances(
    tile: tuple, cells: pa.Table, sources: pa.Table
) -> pa.Table:
    """Compute one tile's contribution to the distances between the sources in its two bands.

    Shard 0 adds a baseline that treats the whole vocabulary as unused, and each shard corrects
    that baseline for its own terms.
    """
    _, shard, low_band, high_band = (scalar.as_py() for scalar in tile)
    names = sources["name"].combine_chunks()
    unused_shares = sources["unused_share"].to_numpy()
    digests = KeyGroups(cells["digest"].to_numpy())
    terms = KeyGroups(digests.of_item << 32 | cells["variant"].to_numpy())
    shares = np.repeat(unused_shares[:, None], len(terms.keys), axis=1)
    shares[pc.index_in(cells["name"], names).to_numpy(), terms.of_item] = cells[
        "share"
    ].to_numpy()
    baseline_weight = (0 if shard else sources["vocabulary"][0].as_py()) - len(
        terms.keys
    )

    bands = sources["band"].to_numpy()
    pair_mask = (bands[:, None] + bands == low_band + high_band) & ~np.eye(
        len(bands), dtype=bool
    )
    sums = np.zeros(pair_mask.shape, np.int64)
    for i, row_mask in enumerate(np.triu(pair_mask)):
        sums[i, row_mask] = np.abs(shares[row_mask] - shares[i]).sum(axis=1)
    distances = (
        sums + sums.T + baseline_weight * np.abs(unused_shares[:, None] - unused_shares)
    )
    left_indices, right_indices = np.nonzero(pair_mask)
    return pa.table(
        {
            "lang": sources["tile_lang"].take(left_indices),
            "source": names.take(left_indices),
            "item": names.take(right_indices),
            "value": distances[pair_mask],
        }
    )


def _find_overused_terms(
    cells: DataFrame, term_lookup: DataFrame, settings: DivergenceSettings
) -> DataFrame:
    """Return each group's most overused terms, including ties at the cutoff.

    Term strings are joined only for these rows. Spark applies the `row_number` limit within each
    task before shuffling by group.
    """
    excess_expr = (
        f"share - {_scaled_share('lang_count', 'lang_total', settings)} AS value"
    )
    overused_df = cells.selectExpr(*GROUP, *TERM_KEY, excess_expr).filter("value > 0")
    ranked_df = derive(overused_df, place=f"row_number() {_OVER_GROUP_WINDOW('')}")
    cutoffs = aggregate(
        ranked_df.filter(f"place <= {settings.top_terms}"), GROUP, cutoff="min(value)"
    )
    top_terms_df = overused_df.join(materialize(cutoffs, "term-cutoffs"), GROUP).filter(
        "value >= cutoff"
    )
    return top_terms_df.join(term_lookup, TERM_KEY).withColumnRenamed("term", "item")
