"""Rules that distinguish personal entities (redacted) from medical entities (kept)."""

from collections.abc import Collection
from dataclasses import dataclass

from carecorpus import lexicons
from carecorpus.functions.regex import to_unicode_regex
from carecorpus.functions.sql import Sql, is_in
from carecorpus.functions.text import contains_any, has_match
from carecorpus.protected_names import (
    ORGANIZATION,
    PLACE,
    TERM,
    ProtectedNameSource,
    normalize_name,
)


@dataclass(frozen=True)
class EntityRules:
    """SQL predicates over an entity's text, context window and context class."""

    text: Sql
    window: Sql
    context: Sql
    protected: ProtectedNameSource

    def is_medical_term(self) -> Sql:
        """Match an allowlisted term, a disease name or a dosage."""
        matches_pattern = has_match(
            self._name(), to_unicode_regex("|".join(lexicons.MEDICAL_TERM_PATTERNS))
        )
        return f"({self.protected.lists(TERM, self._name())} OR {matches_pattern})"

    def is_medical_organization(self) -> Sql:
        """Match an allowlisted organisation, or one with a medical name in a medical context."""
        is_allowlisted = self.protected.lists(ORGANIZATION, self._name())
        has_medical_keyword = contains_any(self._name(), lexicons.ORGANIZATION_KEYWORDS)
        return f"({is_allowlisted} OR ({self.context} = 'medical' AND {has_medical_keyword}))"

    def is_place_of_care(self) -> Sql:
        """Match an allowlisted place in a medical context, or any place near a care facility cue."""
        is_allowlisted = self.protected.lists(PLACE, self._name())
        has_facility_cue = contains_any(
            f"lower({self.window})", lexicons.CARE_FACILITY_CUES
        )
        return (
            f"(({self.context} = 'medical' AND {is_allowlisted}) OR {has_facility_cue})"
        )

    def is_person_name(self) -> Sql:
        """Match a private person's name, as opposed to a drug, role, username or eponym."""
        return f"(NOT {self.is_medical_term()} AND {self._reads_as_name()})"

    def needs_redaction(self, label: Sql, identifier_labels: Collection[str]) -> Sql:
        """Check whether an entity with this label must be redacted. Unknown labels are kept."""
        return f"""CASE
            WHEN {is_in(label, lexicons.CLINICAL_LABELS)} OR {self.is_medical_term()} THEN false
            WHEN {is_in(label, lexicons.PERSON_LABELS)} THEN {self._reads_as_name()}
            WHEN {is_in(label, lexicons.ORGANIZATION_LABELS)}
                THEN NOT {self.is_medical_organization()}
            WHEN {is_in(label, lexicons.PLACE_LABELS)} THEN NOT {self.is_place_of_care()}
            WHEN {is_in(label, identifier_labels)} THEN true
            WHEN {is_in(label, lexicons.MISC_ENTITY_LABELS)} THEN {self.context} != 'medical'
            ELSE false
        END"""

    def _reads_as_name(self) -> Sql:
        return f"""CASE
            WHEN {is_in(self._name(), lexicons.NAME_STOPWORDS)} THEN false
            WHEN {contains_any(self._name(), lexicons.USERNAME_FRAGMENTS)} THEN false
            WHEN {self.context} = 'medical'
                THEN {contains_any(f"lower({self.window})", lexicons.PERSONAL_CUES)}
            ELSE {self.context} = 'personal' OR length({self.text}) > 2
        END"""

    def _name(self) -> Sql:
        return normalize_name(self.text)
