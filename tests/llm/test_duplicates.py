import hashlib
from collections import Counter

import numpy as np
import pytest

from quayside.llm import neighbours, suffixes
from quayside.llm.components import connected_components
from quayside.llm.neighbours import near_duplicates
from quayside.llm.passages import without_repeated_passages
from quayside.llm.suffixes import suffix_order, told_apart, without_earlier_strings


def rows_of(documents):
    return sorted({(r["doc_id"], r["text"]) for r in documents.select("doc_id", "text").collect()},
                  key=lambda r: (r[0] is not None, r[0] or 0))


def test_repeated_passages_match_a_count_of_all_windows(documents, nothing):
    length = 35
    texts = {i: (t or "").encode().split() for i, t in rows_of(documents)}
    seen = Counter(tuple(w[i:i + length]) for w in texts.values() for i in range(len(w) - length + 1))
    got = without_repeated_passages(documents).collect()
    assert len(got) == documents.count()
    for row in got:
        words = texts[row["doc_id"]]
        gone = {j for i in range(len(words) - length + 1) if seen[tuple(words[i:i + length])] > 1 for j in range(i, i + length)}
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        assert (row["n_words"], row["n_removed"], row["kept_text"]) == (len(words), len(gone), kept.decode())
        assert row["kept_sha256"] == hashlib.sha256(kept).hexdigest()
    assert without_repeated_passages(nothing).count() == 0


def check_earlier_strings(documents, length):
    seen, want = set(), {}
    for name, text in rows_of(documents):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if data[i:i + length] in seen:
                gone[i:i + length] = b"\1" * length
            seen.add(data[i:i + length])
        kept = bytes(b for b, cut in zip(data, gone, strict=True) if not cut)
        want[name] = (len(data), sum(gone), len(bytes(gone).replace(b"\0", b" ").split()), hashlib.sha256(kept).hexdigest())
    got = without_earlier_strings(documents, length).collect()
    assert len(got) == documents.count()
    assert all((r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) == want[r["doc_id"]] for r in got)


def test_earlier_strings_match_a_scan_in_order(documents, nothing):
    check_earlier_strings(documents, 100)
    assert without_earlier_strings(nothing).count() == 0


def test_crowded_anchors_give_the_same_strings(documents, monkeypatch):
    monkeypatch.setattr(suffixes, "LARGE_ANCHOR_BYTES", 150)
    check_earlier_strings(documents, 60)


def test_interval_expansion_tells_prefixes_apart():
    data = np.frombuffer(b"abracadabra abracadabra xyz" * 2, np.uint8)
    for length in (1, 3, 8):
        order = suffix_order(data, length)
        ring = [bytes(np.roll(data, -i)[:length]) for i in order.tolist()]
        assert ring == sorted(ring)
        want = [True, *(a != b for a, b in zip(ring, ring[1:]))]
        assert told_apart(data[order - 1], length).tolist() == want


def brute_groups(documents, length, percent):
    sets = {}
    for name, text in rows_of(documents):
        words = (text or "").encode().lower().split()
        sets[name] = {tuple(words[i:i + length]) for i in range(max(len(words) - length, 0) + 1)} if words else set()
    group = {n: n for n in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = min((group[a], group[b]), key=lambda n: (n is None, n or 0))
    return {n: (len(sets[n]), group[n]) for n in sets}


def test_near_duplicates_match_all_pairs(documents, nothing):
    for length in (2, 5):
        want = brute_groups(documents, length, 80)
        got = near_duplicates(documents, length).collect()
        assert len(got) == documents.count()
        assert all((r["n_shingles"], r["component_id"]) == want[r["doc_id"]] for r in got)
        assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)
    assert near_duplicates(nothing).count() == 0


def test_dense_nodes_keep_their_links(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "PART_SETS", 8)
    monkeypatch.setattr(neighbours, "PART_SHINGLES", 200)
    random = np.random.default_rng(3)
    base = [f"t{i}" for i in range(60)]
    rows = []
    for name in range(60):
        words = list(base)
        for place in random.integers(0, 60, name % 7):
            words[place] = f"edit{name}"
        rows.append((name, " ".join(words)))
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    want = brute_groups(documents, 2, 80)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(documents, 2).collect()} == want


@pytest.mark.parametrize("depth", [3, 7])
def test_pairs_of_the_least_similarity_are_found(spark, monkeypatch, depth):
    """With trees for a recall of 0.9, deep ones too, at least that share of pairs is found."""
    monkeypatch.setattr(neighbours, "path_depth", lambda sets: depth)
    rows = []
    for pair in range(400):
        words = [f"p{pair}w{i}" for i in range(91)]
        rows += [(2 * pair, " ".join(words[:82])), (2 * pair + 1, " ".join(words[9:]))]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert len({n for n, g in brute_groups(documents.limit(2), 2, 80).values()}) == 1
    assert near_duplicates(documents, 2, recall=0.9).where("not kept").count() >= 360


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a bigint, b bigint")
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}
