from collections.abc import Callable, Sequence

import pytest
from pyspark.sql import DataFrame

from tests.llm.support import DOCUMENT_SCHEMA


@pytest.fixture(scope="session")
def documents_of(table: Callable) -> Callable[[Sequence[str | None]], DataFrame]:
    """Return a factory that builds a `(doc_id, text)` DataFrame from texts, with IDs from 0."""
    return lambda texts: table(list(enumerate(texts)), DOCUMENT_SCHEMA).coalesce(2)
