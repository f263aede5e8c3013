"""Inline and table-backed redaction allowlists of medical terms, organisations and places."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import DataFrame

from carecorpus.frames import aggregate
from carecorpus.functions.sql import Sql, identifier, is_in, literal
from carecorpus.functions.text import strip
from carecorpus.storage import materialize

TERM, ORGANIZATION, PLACE = KINDS = "protected_term", "protected_org", "protected_place"

LISTED_FLAG_COLUMN = "_listed"
"""Column of allowlist matches added by `ProtectedNamesTable.look_up`."""


def normalize_name(text: Sql) -> Sql:
    """Trim and lowercase a name for comparison with the allowlists."""
    return f"lower({strip(text)})"


@dataclass(frozen=True)
class InlineProtectedNames:
    """Small allowlists of lowercase names, inlined in the query plan to avoid a shuffle."""

    terms: tuple[str, ...] = ()
    organizations: tuple[str, ...] = ()
    places: tuple[str, ...] = ()

    def look_up(
        self, df: DataFrame, texts: Sql, key_columns: Sequence[str]
    ) -> DataFrame:
        """Return `df` unchanged, since `lists` needs no lookup for inlined names."""
        return df

    def lists(self, kind: str, name: Sql) -> Sql:
        """Return a predicate testing whether a normalized name is in the `kind` allowlist."""
        names_by_kind = dict(zip(KINDS, (self.terms, self.organizations, self.places)))
        return is_in(name, names_by_kind[kind])


@dataclass(frozen=True)
class ProtectedNamesTable:
    """Allowlists of any size, such as a medical thesaurus, materialized as `(kind, name)` rows.

    Produces the same results as `InlineProtectedNames`. `checksum` identifies the table's contents
    when settings are compared.
    """

    names: DataFrame = field(repr=False, compare=False)
    checksum: str

    @classmethod
    def of(cls, entries: DataFrame) -> Self:
        """Build from `(kind, content)` rows of the three `KINDS`; `content` must be normalized."""
        protected_df = entries.filter(f"{is_in('kind', KINDS)} AND content IS NOT NULL")
        names = materialize(
            protected_df.selectExpr("kind", "content AS name").distinct(), "names"
        )
        checksum = names.selectExpr(
            "sum(CAST(xxhash64(kind, name) AS decimal(20)))"
        ).first()[0]
        return cls(names, str(checksum))

    def look_up(
        self, df: DataFrame, texts: Sql, key_columns: Sequence[str]
    ) -> DataFrame:
        """Add the allowlist matches for each row's `texts` array; `key_columns` should be unique.

        Each row is exploded into a payload row plus one row per distinct name, joined to the
        allowlist, and regrouped by key. This costs two shuffles, but upstream work such as tagging
        runs only once and no unredacted text is persisted. The table's size is known, so Spark
        broadcasts it if it is small and otherwise splits partitions skewed by very common names.
        """
        columns = ", ".join(map(identifier, df.columns))
        names_expr = f"coalesce(array_distinct(transform({texts}, it -> {normalize_name('it')})), array())"
        exploded_df = df.selectExpr(
            f"struct({', '.join(key_columns)}) AS _key",
            f"struct({columns}) AS _row",
            f"posexplode(array_prepend({names_expr}, NULL)) AS (_part, _name)",
        ).selectExpr(
            "_key",
            "if(_part = 0, _row, NULL) AS _row",
            "if(_part = 0, string(_key), _name) AS name",
        )
        matches_agg = {
            LISTED_FLAG_COLUMN: "collect_list(struct(kind, name)) FILTER (WHERE kind IS NOT NULL)"
        }
        joined_df = exploded_df.join(self.names, "name", "left")
        grouped_df = aggregate(
            joined_df, ["_key"], _rows="collect_list(_row)", **matches_agg
        )
        return grouped_df.selectExpr("inline(_rows)", LISTED_FLAG_COLUMN)

    def lists(self, kind: str, name: Sql) -> Sql:
        """Return the `kind` allowlist predicate for a normalized name; call `look_up` first."""
        return f"array_contains({LISTED_FLAG_COLUMN}, struct({literal(kind)} AS kind, {name} AS name))"


ProtectedNameSource = InlineProtectedNames | ProtectedNamesTable
