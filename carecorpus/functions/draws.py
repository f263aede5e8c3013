"""Deterministic, hash-based random sampling.

Each random value is a hash of the seed, a salt and the row key. Unlike `rand()`, it is stable
across repartitioning and task retries, and values with different salts are independent.
"""

from collections.abc import Sequence

from carecorpus.functions.sql import Sql, literal


def random_bits(key_cols: Sequence[Sql], seed: int, salt: str) -> Sql:
    """Hash the salt, seed and key columns into 64 uniformly distributed bits."""
    return f"xxhash64({literal(f'{salt}:{seed}')}, {', '.join(key_cols)})"


def bernoulli_trial(bits: Sql, probability: float) -> Sql:
    """Return a boolean expression that is true with the given probability."""
    return f"(shiftrightunsigned({bits}, 11) < {int(probability * 2**53)})"


def choose(bits: Sql, options: Sequence[str]) -> Sql:
    """Select one of `options` uniformly at random."""
    return f"get({literal(options)}, int(pmod({bits}, {len(options)})))"
