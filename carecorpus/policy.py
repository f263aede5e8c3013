"""Site configuration: policy texts, protected names and context prototypes."""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from carecorpus.constants import DOMAINS
from carecorpus.frames import collect_bounded
from carecorpus.functions.sql import is_in
from carecorpus.protected_names import (
    KINDS,
    ProtectedNameSource,
    InlineProtectedNames,
    ProtectedNamesTable,
)

MAX_POLICY_ENTRIES = 10_000
MAX_PROTOTYPES = 1_000


@dataclass(frozen=True)
class SitePolicy:
    """Site-specific texts that jobs insert into prompts, training answers and responses."""

    instructions: Mapping[str, str]
    openers: Mapping[str, tuple[str, ...]]
    no_links: str
    referral: str
    reminder: str
    helpline: str
    crisis_message: str
    crisis_resources: tuple[str, ...]
    disclaimers: tuple[str, ...]
    rubric: str
    protected: ProtectedNameSource = InlineProtectedNames()

    @classmethod
    def from_table(cls, df: DataFrame) -> Self:
        """Load `(entry_name, kind, content)` rows; list entries are named `kind_1`, `kind_2`, etc.

        The number of protected names is unbounded. If the table exceeds `MAX_POLICY_ENTRIES` rows,
        they remain in a DataFrame instead of being collected to the driver.
        """
        entries = df.take(MAX_POLICY_ENTRIES + 1)
        names_table = None
        if len(entries) > MAX_POLICY_ENTRIES:
            texts_df = df.filter(f"NOT {is_in('kind', KINDS)}")
            entries = collect_bounded(
                texts_df, MAX_POLICY_ENTRIES, "The policy's wording"
            )
            names_table = ProtectedNamesTable.of(df)
        entries.sort(key=lambda entry: (len(entry["entry_name"]), entry["entry_name"]))
        contents_by_kind = defaultdict(list)
        for entry in entries:
            contents_by_kind[entry["kind"]].append(entry["content"])

        def get_required(kind: str) -> tuple[str, ...]:
            if not contents_by_kind[kind]:
                raise ValueError(f"The policy table has no entry of kind {kind!r}")
            return tuple(contents_by_kind[kind])

        return cls(
            instructions={
                domain: get_required(f"instruction_{domain}")[0] for domain in DOMAINS
            },
            openers={domain: get_required(f"opener_{domain}") for domain in DOMAINS},
            no_links=get_required("no_links")[0],
            referral=get_required("referral")[0],
            reminder=get_required("reminder")[0],
            helpline=get_required("helpline")[0],
            crisis_message=get_required("crisis_message")[0],
            crisis_resources=tuple(contents_by_kind["crisis_resource"]),
            disclaimers=get_required("disclaimer"),
            rubric=get_required("rubric")[0],
            protected=names_table
            or InlineProtectedNames(*(tuple(contents_by_kind[kind]) for kind in KINDS)),
        )


@dataclass(frozen=True)
class Prototype:
    """An example sentence for the `medical` or `personal` context class, with its embedding."""

    context_class: str
    sentence: str
    embedding: tuple[float, ...] = ()


def load_prototypes(df: DataFrame) -> tuple[Prototype, ...]:
    """Load prototypes from `(context_class, sentence, embedding)` rows."""
    rows = collect_bounded(df, MAX_PROTOTYPES, "The prototype table")
    return tuple(
        Prototype(row["context_class"], row["sentence"], tuple(row["embedding"] or ()))
        for row in rows
    )
