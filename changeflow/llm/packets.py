"""Batched routing of small requests to hash buckets, and of replies back to their senders.

A request is one column of a 64-bit integer matrix: its hash, a request id below 2**32 that the
reply echoes, and any payload the bucket needs. All requests from a sender to one bucket are
shuffled as a single compressed packet. Sender state (the ``note``) is passed through under a
negative bucket id.

The numbers of senders and buckets both grow with the input, so packets would shrink to single
requests. Above ``MAX_PACKETS`` buckets, senders therefore target bucket ranges instead. A relay
merges the requests for one range from a subset of senders, forwards them, and routes the replies
back.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pmod, when, xxhash64

from changeflow.llm.arrays import sizes_to_bounds, parent_indices, run_bounds
from changeflow.llm.planes import from_planes, to_planes
from changeflow.llm.tasks import Columns, iter_groups, map_batches, map_groups

MAX_PACKETS = 8192
TABLES_FIELD = ("tables", pa.list_(pa.binary()))

# Takes all requests for a bucket; returns the indices of those answered and their reply values.
RequestHandler = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]

_PACKET_SCHEMA = pa.schema(
    [("bucket", pa.int64()), ("sender", pa.int64()), TABLES_FIELD]
)
_TICKET_BITS = 32
_FIRST_RELAY_ID = 1 << 62


def query_buckets(
    df: DataFrame,
    build_requests: Callable[..., Iterable[Columns]],
    answer: RequestHandler,
    buckets: int,
) -> DataFrame:
    """Route requests to buckets and return the replies per ``sender``, for ``unpack_replies``.

    Args:
        df: Input rows from which the requests are built.
        build_requests: Takes a partition's batches and ``buckets``, and yields the output of
            ``build_packets``.
        answer: Handler for the requests of one bucket.
        buckets: Minimum number of buckets.
    """
    relays_per_range = math.ceil(buckets / MAX_PACKETS)
    num_ranges = math.ceil(buckets / relays_per_range)
    packets_df = map_batches(
        df, partial(build_requests, buckets=num_ranges), _PACKET_SCHEMA
    )
    reply_fn = partial(_handle_requests, answer=answer)
    if relays_per_range == 1:
        return map_groups(packets_df, "bucket", reply_fn, _PACKET_SCHEMA)

    bucket = col("bucket")
    relay_id = bucket * relays_per_range + pmod(xxhash64("sender"), relays_per_range)
    routed_df = packets_df.withColumn(
        "bucket", when(bucket < 0, bucket).otherwise(relay_id)
    )
    relayed_df = map_groups(
        routed_df,
        "bucket",
        partial(_relay_requests, buckets=num_ranges * relays_per_range),
        _PACKET_SCHEMA,
    )
    replies_df = map_groups(relayed_df, "bucket", reply_fn, _PACKET_SCHEMA)
    return map_groups(replies_df, "sender", _relay_replies, _PACKET_SCHEMA)


def build_packets(
    sender_id: int, requests: np.ndarray, note: list[np.ndarray], buckets: int
) -> Columns:
    """Build one packet per target bucket, plus one for the sender state in ``note``.

    ``sender_id`` must be in [0, 2**62), and ``requests`` must be sorted by ascending hash.
    """
    bucket_ids = ((requests[0] >> 32) * np.uint64(buckets) >> 32).view(np.int64)
    target_buckets, payloads = _pack_by_key(requests, bucket_ids)
    return [
        np.append(target_buckets, -1 - sender_id),
        np.full(len(payloads) + 1, sender_id),
        [*payloads, list(map(pack, note))],
    ]


def unpack_replies(replies: pa.RecordBatch) -> tuple[list[np.ndarray], np.ndarray]:
    """Return one sender's state and a matrix of its reply values and request ids."""
    state, *payloads = replies.sort_by("bucket")["tables"].to_pylist()
    matrices = [
        np.empty((2, 0), np.uint64),
        *[unpack(packed) for (packed,) in payloads],
    ]
    return list(map(unpack, state)), np.concatenate(matrices, axis=1)


def table(*rows: np.ndarray) -> np.ndarray:
    """Stack equal-length arrays of 64-bit integers into a uint64 matrix."""
    return np.stack([row.view(np.uint64) for row in rows])


def pack(numbers: np.ndarray) -> bytes:
    """Compress a matrix, splitting it into byte planes so that unused bits compress away.

    The first row is delta-encoded, so compression is best when it is in ascending order.
    """
    deltas = numbers.copy()
    deltas[0, 1:] -= numbers[0, :-1]
    return bytes([len(numbers)]) + zstandard.compress(to_planes(deltas.ravel()), 1)


def unpack(packed: bytes) -> np.ndarray:
    """Decompress a matrix serialized by ``pack``."""
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(8, -1)
    matrix = from_planes(planes, planes.shape[1], np.dtype(np.uint64)).reshape(
        packed[0], -1
    )
    np.cumsum(matrix[0], out=matrix[0])
    return matrix


def _handle_requests(
    groups: pa.RecordBatch, bounds: np.ndarray, answer: RequestHandler
) -> Iterator[Columns]:
    for packets in iter_groups(groups, bounds):
        if packets["bucket"][0].as_py() < 0:
            yield packets.columns
            continue
        requests, sender_indices, sender_ids = _merge_requests(packets)
        answered_indices, values = answer(requests)
        yield _build_reply_packets(
            table(values, requests[1, answered_indices]),
            sender_ids[sender_indices[answered_indices]],
        )


def _relay_requests(
    groups: pa.RecordBatch, bounds: np.ndarray, buckets: int
) -> Iterator[Columns]:
    """Forward each relay's requests, tagging every request id with the index of its sender.

    The sender ids are saved as the relay's state so that replies can be routed back.
    """
    for packets in iter_groups(groups, bounds):
        if (relay_id := packets["bucket"][0].as_py()) < 0:
            yield packets.columns
            continue
        requests, sender_indices, sender_ids = _merge_requests(packets)
        requests[1] |= sender_indices.view(np.uint64) << _TICKET_BITS
        sorted_requests = requests[:, np.argsort(requests[0])]
        yield build_packets(
            _FIRST_RELAY_ID + relay_id, sorted_requests, [table(sender_ids)], buckets
        )


def _relay_replies(groups: pa.RecordBatch, bounds: np.ndarray) -> Iterator[Columns]:
    for replies in iter_groups(groups, bounds):
        if replies["sender"][0].as_py() < _FIRST_RELAY_ID:
            yield replies.columns
            continue
        ((sender_ids,),), (values, request_ids) = unpack_replies(replies)
        sender_indices, request_ids = np.divmod(request_ids, 1 << _TICKET_BITS)
        order = np.lexsort([values, sender_indices])
        yield _build_reply_packets(
            table(values, request_ids)[:, order],
            sender_ids.view(np.int64)[sender_indices[order]],
        )


def _merge_requests(
    packets: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated requests, the sender index of each request, and the sender ids.

    Senders are sorted so that their indices are deterministic across task retries.
    """
    packets = packets.sort_by("sender")
    matrices = list(map(unpack, packets["tables"].flatten().to_pylist()))
    sender_indices = parent_indices(
        sizes_to_bounds([matrix.shape[1] for matrix in matrices])
    )
    return (
        np.concatenate(matrices, axis=1),
        sender_indices,
        packets["sender"].to_numpy(),
    )


def _build_reply_packets(replies: np.ndarray, sender_ids: np.ndarray) -> Columns:
    recipient_ids, payloads = _pack_by_key(replies, sender_ids)
    return [np.zeros_like(recipient_ids), recipient_ids, payloads]


def _pack_by_key(
    numbers: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, list[list[bytes]]]:
    """Return the key and the packed matrix columns for each run of equal ``keys``."""
    bounds = run_bounds(keys)
    return keys[bounds[:-1]], [
        [pack(numbers[:, start:end])] for start, end in pairwise(bounds)
    ]
