"""Shared lines and shards against plain versions over all rows."""

import zlib
from collections import Counter, defaultdict

from dockwatch.llm import queries, repeated_lines, shards


def plain_drop(rows, min_chars, min_docs):
    def key(line):
        line = line.strip(" \t\n\v\f\r")
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line)

    holders = defaultdict(list)
    for i, text in rows:
        for k in {key(line) for line in (text or "").split("\n")}:
            holders[k].append(i)
    shared = {k: max((i for i in ids if i is not None), default=None)
              for k, ids in holders.items() if len(k) >= min_chars and len(ids) >= min_docs}
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if shared.get(key(x), i) == i]
        out.append((i or 0, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out)


def test_shared_lines(spark, odd_docs, sf_small):
    extra = spark.createDataFrame(
        [(20, "  The FIRST line is long enough. \nmine", "a", 1), (21, "the first line is long enough.", None, 1),
         (22, "same row here, twice over", "a", None), (23, "the first line is long enough.\r\n\n", "a", 0)],
        odd_docs.schema)
    docs = odd_docs.union(extra)
    kept = repeated_lines.drop_shared_lines(docs)
    assert kept.columns == [*docs.columns, "n_lines", "n_dropped"]
    want = plain_drop([(r["doc_id"], r["text"]) for r in docs.collect()], 20, 3)
    assert sorted((r["doc_id"] or 0, r["text"] or "", r["n_lines"], r["n_dropped"]) for r in kept.collect()) == want
    table = queries.read_documents(spark, sf_small)
    want = plain_drop([(r["doc_id"], r["text"]) for r in table.collect()], 20, 3)
    found = repeated_lines.drop_shared_lines(table).collect()
    assert sorted((r["doc_id"], r["text"] or "", r["n_lines"], r["n_dropped"]) for r in found) == want
    assert sum(w[3] for w in want)
    assert not repeated_lines.drop_shared_lines(docs.where("false")).count()


def test_shards_are_even_and_gapless(spark, sf_small):
    rows = queries.even_shards(spark, sf_small).collect()
    docs = {r["doc_id"]: (r["text"] or "").encode() for r in queries.read_documents(spark, sf_small).collect()}
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in rows} == {
        i: (len(b) + 8, zlib.crc32(b)) for i, b in docs.items()}
    places, sizes = defaultdict(list), Counter()
    for r in rows:
        places[r["shard"]].append(r["slot"])
        sizes[r["shard"]] += r["size"]
    assert all(sorted(x) == list(range(len(x))) for x in places.values())
    assert max(sizes.values()) - min(sizes.values()) <= max(len(b) + 8 for b in docs.values())


def test_odd_records(spark, odd_docs):
    records = shards.slot_records(odd_docs, slots=8)
    slot_map = spark.createDataFrame([(i, i % 3) for i in range(8)], "virtual_slot int, shard int")
    rows = shards.place_records(records, slot_map).collect()
    assert sorted(r["size"] for r in rows) == sorted(len((r["text"] or "").encode()) + 8 for r in odd_docs.collect())
    assert not shards.place_records(records.where("false"), slot_map).count()


def test_editing_the_map_moves_little():
    sizes = {slot: 100 + slot * 37 % 50 for slot in range(512)}
    first = shards.assign_slots(sizes, 8, 512)
    grown = shards.assign_slots(sizes, 9, 512, first)
    loads = Counter()
    for slot, shard in grown.items():
        loads[shard] += sizes[slot]
    assert max(loads.values()) - min(loads.values()) <= 150
    moved = [slot for slot in first if first[slot] != grown[slot]]
    assert len(moved) <= 512 / 9 * 1.2
    assert shards.assign_slots(sizes, 9, 512, grown) == grown
