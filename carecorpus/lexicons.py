"""Default word lists, patterns and labels. Site-specific wording is set in the policy table."""

# Identifier regexes by label. If two match the same text, the earlier one takes precedence.
IDENTIFIER_PATTERNS = {
    "EMAIL": r"\b[\w.-]+@[\w.-]+\.\w+\b",
    "PHONE": r"\b(?:\(\d{3}\)\s*|\d{3}[.-]?)\d{3}[.-]?\d{4}\b",
    "SSN": r"\b\d{3}[.-]?\d{2}[.-]?\d{4}\b",
    "PATIENT_ID": r"\b(?:patient|case|record|id)\s*(?:id|#|num|number)?\s*:?\s*\d+\b",
    "USERNAME": r"\b@[A-Za-z0-9_]{3,20}\b",
    "IP_ADDRESS": r"\b(?:\d{1,3}\.){3}\d{1,3}\b",
    "CREDIT_CARD": r"\b(?:\d{4}[.\s-]?){3}\d{4}\b",
    "DATE": r"\b\d{1,2}[/-]\d{1,2}[/-]\d{4}\b",
    "MEDICAL_RECORD": r"\b(?:mrn|medical record|chart)\s*#?\s*:?\s*\d+\b",
}

# The strict set also matches parenthesized area codes and standalone handles, and excludes ZIP+4
# postal codes.
STRICT_IDENTIFIER_PATTERNS = IDENTIFIER_PATTERNS | {
    "PHONE": r"(?:\(\d{3}\)\s*|\b\d{3}[.-]?)\d{3}[.-]?\d{4}\b",
    "SSN": r"\b(?!\d{5}-\d{4}\b)\d{3}[.-]?\d{2}[.-]?\d{4}\b",
    "USERNAME": r"@[A-Za-z0-9_]{3,20}\b",
}

# Entity labels, grouped by the redaction rule that applies to them.
CLINICAL_LABELS = ("DISEASE", "CHEMICAL")
PERSON_LABELS = ("PERSON", "PATIENT", "DOCTOR", "NAME")
ORGANIZATION_LABELS = ("ORG", "ORGANIZATION")
PLACE_LABELS = ("GPE", "LOCATION", "CITY", "STATE", "COUNTRY")
MISC_ENTITY_LABELS = ("WORK_OF_ART", "PRODUCT", "EVENT")

# Patterns for disease names and dosages, which are never redacted.
MEDICAL_TERM_PATTERNS = (
    r"\w\s*(disease|disorder|syndrome|condition|itis)\b",
    r"\b(mg|ml|mcg|units?|dosage|tablet|capsule|injection)\b",
)

# Keywords that identify a name as a medical organization.
ORGANIZATION_KEYWORDS = (
    "institute",
    "hospital",
    "clinic",
    "medical",
    "health",
    "research",
    "association",
    "foundation",
    "center",
    "university",
    "college",
    "department",
    "division",
    "school of medicine",
)

# Context keywords that identify a nearby location as a care facility.
CARE_FACILITY_CUES = (
    "medical center",
    "hospital",
    "clinic",
    "university",
    "institute",
    "research facility",
    "healthcare system",
    "medical school",
)

# Pronouns, titles and roles that NER taggers misclassify as names.
NAME_STOPWORDS = (
    "i",
    "me",
    "my",
    "dr",
    "mr",
    "ms",
    "mrs",
    "prof",
    "professor",
    "patient",
    "doctor",
    "nurse",
    "therapist",
    "psychiatrist",
    "user",
    "reddit",
    "anonymous",
    "throwaway",
)

# Substrings that indicate a username.
USERNAME_FRAGMENTS = ("user", "anon", "throwaway", "_", "123", "456", "789")

# Phrases indicating that a name in medical text refers to a private individual.
PERSONAL_CUES = (
    "my friend",
    "my family",
    "my spouse",
    "my partner",
    "my mother",
    "my father",
    "my sister",
    "my brother",
    "someone i know",
    "a person",
    "individual named",
    "patient named",
)

# Keywords used by the fallback router.
MENTAL_HEALTH_KEYWORDS = (
    "anxiety",
    "depression",
    "stress",
    "mental",
    "therapy",
    "counseling",
    "mood",
    "emotional",
    "panic",
    "ptsd",
    "trauma",
    "suicide",
    "self-harm",
)
MEDICAL_KEYWORDS = (
    "symptoms",
    "disease",
    "treatment",
    "medication",
    "diagnosis",
    "doctor",
    "hospital",
    "surgery",
    "pain",
    "infection",
    "vaccine",
    "prescription",
)

# Phrases in a training question that trigger a referral.
REFERRAL_CUES = ("suicide", "kill myself", "end it all", "hurt myself", "die")

# Keywords indicating that a training answer already refers the user to a professional.
PROFESSIONAL_CUES = ("consult", "doctor")

# Phrases that flag a crisis query, matched as whole words.
CRISIS_PHRASES = (
    "kill",
    "suicide",
    "die",
    "death",
    "hurt myself",
    "end it all",
    "not worth living",
    "harm",
    "violence",
    "dangerous",
    "weapon",
    "overdose",
    "pills",
    "medication abuse",
)
STRICT_CRISIS_PHRASES = (*CRISIS_PHRASES, "isn't worth living", "isn’t worth living")

# Promotional text to remove from model output, applied in order. Here "." also matches newlines.
PROMOTION_PATTERNS = (
    r"Click here to visit.*?for more.*?information.*?\.",
    r"Click here to.*?Web site.*?\.",
    r"Visit.*?website.*?for more information.*?\.",
    r"Please contact us today to schedule a consultation.*?\.",
    r"Contact us.*?to discuss.*?\.",
    r"For more information.*?visit.*?website.*?\.",
    r"More details can be found at.*?\.",
    r"Additional resources.*?available at.*?\.",
    r"Click here[^\n]*?\.\s*",
)

# Medical and mental health terms that get extra weight in the keyword F1 score.
SCORING_KEYWORDS = (
    "diagnosis",
    "treatment",
    "symptoms",
    "testing",
    "disease",
    "condition",
    "therapy",
    "medication",
    "syndrome",
    "disorder",
    "patient",
    "clinical",
    "medical",
    "health",
    "doctor",
    "physician",
    "hospital",
    "pain",
    "infection",
    "chronic",
    "acute",
    "prognosis",
    "pathology",
    "anxiety",
    "depression",
    "stress",
    "counseling",
    "psychotherapy",
    "psychiatrist",
    "psychologist",
    "mental",
    "emotional",
    "psychological",
    "cognitive",
    "behavioral",
    "mindfulness",
    "coping",
    "support",
    "wellness",
    "self-care",
    "resilience",
    "trauma",
    "ptsd",
    "bipolar",
    "schizophrenia",
    "ocd",
    "adhd",
    "autism",
    "cbt",
    "dbt",
    "emdr",
    "intervention",
    "prevention",
    "recovery",
    "rehabilitation",
    "therapeutic",
    "holistic",
    "integrated",
)

# Phrases keyed by their weight in the empathy score, in hundredths. In order: strong empathy, mild
# empathy, dismissive language and crisis resources.
EMPATHY_PHRASES = {
    20: (
        "i understand how you feel",
        "that sounds really difficult",
        "you're not alone in this",
        "it takes courage to reach out",
        "your feelings are valid",
        "i hear you",
        "that must be overwhelming",
        "it's okay to feel this way",
        "you deserve support",
    ),
    10: (
        "understand",
        "difficult",
        "challenging",
        "support",
        "help available",
        "normal to feel",
        "common experience",
        "many people feel",
        "you matter",
    ),
    -30: (
        "just get over it",
        "stop worrying",
        "it's not a big deal",
        "you shouldn't feel",
        "snap out of it",
        "just think positive",
        "others have it worse",
    ),
    15: (
        "988",
        "crisis text line",
        "national suicide prevention",
        "emergency services",
        "crisis hotline",
        "immediate help",
        "call 911",
        "emergency room",
    ),
}
DISMISSIVE_PHRASES = EMPATHY_PHRASES[-30]
CRISIS_RESOURCE_PHRASES = EMPATHY_PHRASES[15]
