"""Constants shared across tables and jobs."""

MENTAL_HEALTH = "mental_health"
MEDICAL = "medical"
# A domain's class label is its index in this tuple.
DOMAINS = (MENTAL_HEALTH, MEDICAL)

COUNSELLING_SOURCE = "mentalchat"
MEDICAL_SOURCE = "medquad"
# Deduplication priority: a pair found in both sources is kept from the one listed first.
SOURCES = (COUNSELLING_SOURCE, MEDICAL_SOURCE)

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
SPLITS = (TRAIN, VALIDATION, TEST)

# Origin of model requests for chat queries. Requests for test questions use the origin `TEST`.
CHAT = "chat"

PAIR_KEY = ("source", "row_id")
TEXT_FIELDS = ("question", "answer")

DEFAULT_SEED = 42
