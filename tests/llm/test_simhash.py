"""SimHash groups against brute force over all pairs."""

import random

import pytest
from xxhash import xxh64_intdigest

from ledgerflow.llm import simhash
from ledgerflow.llm.components import connected_components
from ledgerflow.session import new_run_dir


def roots_by_search(nodes, near):
    root = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if near(a, b) and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def slow_fingerprint(text, size=3):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(space, " ")
    words = [word for word in lowered.split(" ") if word]
    shingles = [" ".join(words[k:k + size]) for k in range(max(len(words) - size + 1, 1))] if words else []
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_groups_equal_brute_force(spark):
    rng = random.Random(1)
    words = [f"w{k}É" for k in range(400)]
    base = [" ".join(rng.choices(words, k=300)) for _ in range(12)]
    texts = [None, "", " \n", "One", "one", "ONE two", "é\xa0b É", "x " * 3000]
    for text in base:
        texts += [text, text.upper().replace("É", "É"), text + " tail", "new " + text]
        changed = text.split()
        for _ in range(6):
            changed[rng.randrange(300)] = "changed"
            texts.append("  ".join(changed))
    rows = [(k * 3 % 211, text, 0, 0) for k, text in enumerate(texts)]
    rows += [(None, base[0], 0, 0), rows[3], rows[3]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int, component_id int")
    got = [tuple(row) for row in simhash.near_duplicates(docs).collect()]
    prints = {slow_fingerprint(row[1]) for row in rows}
    root = roots_by_search(prints, lambda a, b: (a ^ b).bit_count() <= 2)
    named = {}
    for key, text, *_ in rows:
        if key is not None:
            at = root[slow_fingerprint(text)]
            named[at] = min(named.get(at, key), key)
    expected = [(key, slow_fingerprint(text), named[root[slow_fingerprint(text)]]) for key, text, *_ in rows]
    order = lambda row: (row[0] is None, row)
    assert sorted(((a, b % 2**64, c) for a, b, c in got), key=order) == sorted(expected, key=order)
    assert 12 <= len(set(named.values())) < len(prints)
    kept = simhash.keep_first(docs, simhash.near_duplicates(docs))
    assert {row.doc_id for row in kept.collect()} == {None, *named.values()}
    assert kept.columns == docs.columns


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
def test_links_connect_like_all_pairs(spark, max_bits):
    rng = random.Random(max_bits)
    codes = {-1, 0, 1, -2**63, 2**63 - 1}
    for _ in range(25):
        code = rng.getrandbits(64) - 2**63
        codes.add(code)
        for _ in range(3):
            for _ in range(rng.randrange(4)):
                code ^= 1 << rng.randrange(63)
            codes.add(code)
    frame = spark.createDataFrame([(code, code) for code in codes], "fingerprint long, first_key long")
    links = simhash.fingerprint_links(frame, new_run_dir(spark, "test"), max_bits)
    found = dict(map(tuple, connected_components(spark, links, new_run_dir(spark, "test")).collect()))
    expected = roots_by_search(codes, lambda a, b: ((a ^ b) % 2**64).bit_count() <= max_bits)
    assert {code: found.get(code, code) for code in codes} == expected


def test_long_chain_and_empty_table(spark):
    chain = spark.range(200).selectExpr("id a", "id + 1 b")
    found = connected_components(spark, chain, new_run_dir(spark, "test")).collect()
    assert len(found) == 200 and {row.root for row in found} == {0}
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).count() == 0
