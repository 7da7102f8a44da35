"""Deduplication of incoming rows against a large existing table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.sql import fingerprint, named_columns
from ebbwatch.operators.membership import MAY_MATCH, hash_filter, with_may_match_flag

# At 8 bytes per row, broadcasting this many hashes takes about 100 MB including the index.
MAX_BROADCAST_HASHES = 4_000_000


def anti_join_by_fingerprint(
    incoming: DataFrame,
    existing: DataFrame,
    columns: Sequence[str],
    max_broadcast: int = MAX_BROADCAST_HASHES,
) -> DataFrame:
    """Return the ``incoming`` rows with no match in ``existing`` on ``columns``, using null-safe equality.

    Only the 128-bit fingerprints of existing rows are shuffled. The incoming hashes are broadcast first,
    as a Bloom filter above ``max_broadcast`` rows, to prune non-matching existing rows before the shuffle.
    ``incoming`` is read multiple times, so it should be a plain scan.
    """
    hash_exprs = fingerprint(incoming, columns)
    hashed_incoming = incoming.select("*", *named_columns(**hash_exprs))
    existing_hashes = existing.select(*named_columns(**hash_exprs))
    prefilter_key = next(iter(hash_exprs))
    if incoming.count() <= max_broadcast:
        existing_hashes = existing_hashes.join(
            F.broadcast(hashed_incoming.select(prefilter_key)),
            prefilter_key,
            "left_semi",
        )
    else:
        existing_hashes = (
            with_may_match_flag(
                existing_hashes,
                prefilter_key,
                hash_filter(hashed_incoming, prefilter_key),
            )
            .filter(MAY_MATCH)
            .drop(MAY_MATCH)
        )
    return hashed_incoming.join(existing_hashes, list(hash_exprs), "left_anti").drop(
        *hash_exprs
    )
