"""Ready-made corpus jobs compared with plain Python over all rows of a small folder of tables."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import defaultdict

from vertexflow.llm import jobs
from vertexflow.llm.chat import conversation_digests

RULES = {("net", "/"): "block", ("example.net", "/en/"): "allow", ("example.com", "/de/"): "block", ("org", "/fr/"): "allow"}


def test_document_shards(spark, sf001):
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()}
    found = jobs.document_shards(spark, sf001).collect()
    assert {r.doc_id: (r["size"], r.text_crc32) for r in found} == {i: (len(t) + 8, zlib.crc32(t)) for i, t in texts.items()}
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert len(found) == len(texts) and set(slots) == set(range(24))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def plain_verdict(url):
    after = (url or "").partition("://")[2]
    host = re.match("[^/?#]*", after)[0]
    path = re.match("[^?#]*", after[len(host):])[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [(len(h) + len(p), h + p, v) for (h, p), v in RULES.items() if f".{host}".endswith(f".{h}") and path.startswith(p)]
    return host, path, *(max(fits)[1:] if fits else (None, "allow"))


def test_url_verdicts(spark, sf001):
    urls = {r.page_id: r.url for r in spark.read.parquet(os.path.join(sf001, "pages.parquet")).collect()}
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in jobs.url_verdicts(spark, sf001).collect()}
    assert found == {i: plain_verdict(url) for i, url in urls.items()}


def _sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_conversation_digests(spark, sf001):
    table = spark.read.parquet(os.path.join(sf001, "conversations.parquet")).select("conv_id", "turn", "role", "text")
    turns = defaultdict(list)
    for r in table.collect():
        turns[r.conv_id].append((r.turn is not None, r.turn or 0, r.role or "", r.text or ""))
    found = {r.conv_id: r for r in conversation_digests(table).collect()}
    assert found.keys() == turns.keys()
    for conv_id, own in turns.items():
        own.sort(key=lambda t: t[:2])
        if len({t[:2] for t in own}) < len(own):  # turns of one number may come in either order
            continue
        learned = "".join(text for _, _, role, text in own if role == "assistant")
        want = len(own), _sha256("".join(f"{role}\n{text}\n" for _, _, role, text in own)), len(learned), _sha256(learned)
        assert tuple(found[conv_id])[1:5] == want
