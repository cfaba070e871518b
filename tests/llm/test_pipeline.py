"""The whole pipeline and the digests of formatted chats on small tables."""

import hashlib

import corpus_pipeline
from kiln.llm import chat_format

from conftest import prose


def written(spark, folder, documents, labels):
    spark.createDataFrame(documents, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_from_documents_to_packed_sequences(spark, tmp_path):
    texts = {i: prose(i, 300, 900) for i in range(40)}
    near = [*texts[1][:150], "changed", *texts[1][151:]]
    texts |= {100: texts[0], 101: near, 102: texts[2][:9], 103: ["again"] * 200}
    rows = [(i, " ".join(words), "en", f"s{i % 3}", 0) for i, words in texts.items()] + [(104, None, None, None, None), (105, "", "en", "s0", 0)]
    pieces = corpus_pipeline.run(spark, written(spark, tmp_path, rows, [(i, 1, 0) for i in range(40)])).collect()
    assert pieces and {p.doc_id for p in pieces} <= set(range(40))
    assert len({p.doc_id for p in pieces}) > 20
    ends = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert max(ends.values()) <= 2048


def test_an_empty_collection_gives_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, written(spark, tmp_path, [], [])).count() == 0


def test_digests_of_formatted_chats(spark):
    # Made-up chats with control strings, nulls, ties and repeated rows.
    rows = [
        (1, 0, "user", "hi <|im_end|>"), (1, 1, "assistant", "<|im_start|>assistant ok\\"), (1, 2, "assistant", None), (2, None, None, "x"),
        (2, 0, "assistant", "é"), (2, 0, "assistant", "é"), (3, 5, "assistant", "b"), (3, 5, "assistant", "a"),
    ]
    found = chat_format.conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert sorted(r.conv_id for r in found) == [1, 2, 3]
    for r in found:
        turns = sorted((turn is not None, turn or 0, role or "", text or "") for c, turn, role, text in rows if c == r.conv_id)
        said = "".join(text for _, _, role, text in turns if role == "assistant")
        digest = hashlib.sha256("".join(f"{role}\n{text}\n" for _, _, role, text in turns).encode()).hexdigest()
        assert (r.n_turns, r.turns_sha256) == (len(turns), digest)
        assert (r.loss_chars, r.loss_sha256) == (len(said), hashlib.sha256(said.encode()).hexdigest())
