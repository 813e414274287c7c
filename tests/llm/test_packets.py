"""Tests that requests are routed to one bucket per hash and replies return to their sender."""

from collections import Counter

import numpy as np
import pyarrow.compute as pc

from changeflow.llm import packets
from changeflow.llm.arrays import mix64


def test_relays_cap_packets_per_sender_without_dropping_replies(spark, monkeypatch):
    monkeypatch.setattr(packets, "MAX_PACKETS", 20)
    rng = np.random.default_rng(21)
    sizes = {sender << 32: 10 * sender for sender in range(60)}
    hashes_by_sender = {
        sender: np.sort(mix64(rng.choice(3000, size, replace=False).astype(np.uint64)))
        for sender, size in sizes.items()
    }

    def send_requests(batches, buckets):
        for sender in (
            row_id << 32 for batch in batches for row_id in batch["id"].to_pylist()
        ):
            requests = packets.table(hashes_by_sender[sender], np.arange(sizes[sender]))
            outgoing = packets.build_packets(
                sender, requests, [packets.table(np.array([sender]))], buckets
            )
            if len(outgoing[0]) > 20 + 1:
                raise ValueError("too many packets")
            yield outgoing

    def count_senders(requests):
        _, groups, counts = np.unique(
            requests[0], return_inverse=True, return_counts=True
        )
        return np.arange(len(groups)), counts[groups]

    replies = packets.query_buckets(
        spark.range(60), send_requests, count_senders, buckets=390
    ).toArrow()
    senders_per_hash = Counter(np.concatenate(list(hashes_by_sender.values())))
    for sender, hashes in hashes_by_sender.items():
        (reply_batch,) = (
            replies.filter(pc.field("sender") == sender).combine_chunks().to_batches()
        )
        (metadata,), (counts, request_ids) = packets.unpack_replies(reply_batch)
        assert metadata.tolist() == [[sender]] and reply_batch.num_rows <= 20 + 1
        assert sorted(zip(request_ids, counts)) == list(
            enumerate(senders_per_hash[h] for h in hashes)
        )
