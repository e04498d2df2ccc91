"""The whole pipeline over a small table and over odd rows."""

from collections import Counter

from tokenizers import Tokenizer

import corpus_pipeline
from dockwatch.llm import packing, queries


def test_stages_keep_columns_and_do_their_work(spark, sf_small, word_tokenizer):
    docs = queries.read_documents(spark, sf_small)
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = queries.stored(spark, stage(spark, docs, sf_small), "stage")
        assert docs.columns == columns
        assert not docs.where("n_chars <> length(text)").count() or name == "quality rules"
        counts.append(docs.count())
    assert counts[0] > counts[1] == counts[2] > counts[3] == counts[4]
    packed = corpus_pipeline.run(spark, sf_small)
    assert packed.select("doc_id").distinct().count() == counts[-1]
    tokenizer = Tokenizer.from_str(word_tokenizer)
    tokenizer.encode_special_tokens = True
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    ids = {}
    for r in sorted(packed.collect(), key=lambda r: r["piece"]):
        ids.setdefault(r["doc_id"], []).extend(r["ids"])
    assert ids == {i: [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for i, text in texts.items()}
    joined = packing.join_sequences(packed).collect()
    assert sum(len(r["ids"]) for r in joined) == sum(map(len, ids.values()))
    assert max(len(r["ids"]) for r in joined) <= queries.PACKED_TOKENS


def test_odd_rows_pass_every_stage(spark, odd_docs, sf_small):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, odd_docs, sf_small).count() <= odd_docs.count() + 5
        assert not stage(spark, odd_docs.where("false"), sf_small).count()


def test_near_copies_go_row_by_row(spark, sf_small):
    """Texts made up for the test: copies among rows without an id, and under a shared one."""
    rows = [(1, "first text of all"), (None, "first text of all"), (None, "a text that nothing else is like"),
            (2, "first text of all"), (2, "quite another matter under that id"), (3, "twice the same row"),
            (3, "twice the same row"), (None, "copies without any id"), (None, "copies without any id"), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, sf_small)
    assert kept.columns == docs.columns
    assert Counter(map(tuple, kept.collect())) == Counter(rows[i] for i in (0, 2, 4, 5, 7, 9))
