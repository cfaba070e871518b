"""Every text operator against a plain Python version, an exact round trip or held-out rows."""

import collections
import hashlib
import os
import re

import numpy as np
import pytest

from kiln.llm import (
    chat_format,
    exact_duplicates,
    packing,
    personal_data,
    quality_grades,
    quality_rules,
    repeated_passages,
    similar_documents,
    source_mix,
    toxicity,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def split(text):
    return WORD.findall(text or "")


def test_quality_counts(odd_documents, odd_texts):
    weights = quality_rules.fit_weights(odd_documents, odd_documents.where("doc_id = 4").select("doc_id"))
    measured, m = quality_rules.measure(odd_documents, weights)
    assert m not in odd_documents.columns
    for row in measured.select("doc_id", f"{m}.*").collect():
        text, w = odd_texts[row.doc_id] or "", split(odd_texts[row.doc_id])
        grams = collections.Counter(zip(w, w[1:], w[2:]))
        covered = {i + k for i in range(len(w) - 2) if grams[w[i], w[i + 1], w[i + 2]] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        expected = (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))
        assert tuple(row)[1:6] == expected
        assert (row.score is None) == (not w)


def test_quality_filter_keeps_columns_and_takes_empty_tables(odd_documents):
    trusted = odd_documents.where("doc_id IN (4, 7, 8)").select("doc_id")
    kept = quality_rules.filter_documents(odd_documents, trusted)
    assert kept.columns == odd_documents.columns
    assert {4, 7, 8} <= {r.doc_id for r in kept.collect()}
    nothing = odd_documents.where("false")
    assert quality_rules.filter_documents(nothing, nothing.select("doc_id")).count() == 0


def test_quality_ratio_rejects_in_small_collections(spark):
    # Made-up words: ten documents share words and phrases with the ten trusted ones, five do not.
    def text(i, word):
        return " ".join(f"{word}{(i * 37 + k) % 211}" for k in range(200))

    rows = [(i, text(i, "good" if i < 20 else "junk")) for i in range(25)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = quality_rules.filter_documents(docs, docs.where("doc_id < 10").select("doc_id"))
    assert sorted(r.doc_id for r in kept.collect()) == list(range(20))


def test_every_good_document_is_trusted(spark, tmp_path):
    labels = spark.range(20_500).selectExpr("id AS doc_id", "IF(id < 20400, 1, 0) AS quality")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    assert quality_rules.trusted_documents(spark, str(tmp_path)).count() == 20_400


def test_exact_duplicates(odd_documents, odd_texts):
    groups = collections.defaultdict(list)
    for i, text in odd_texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    expected = {i: (min(v), len(v), i == min(v), hashlib.sha256(k.encode()).hexdigest()) for k, v in groups.items() for i in v}
    assert {r[0]: tuple(r)[1:] for r in exact_duplicates.mark_duplicates(odd_documents).collect()} == expected
    doubled = odd_documents.union(odd_documents)
    assert sorted(r.doc_id for r in exact_duplicates.keep_first(doubled).collect()) == sorted(min(v) for v in groups.values())


def test_similar_documents(odd_documents, odd_texts):
    sets = {}
    for i, text in odd_texts.items():
        w = split(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents.similar_groups(odd_documents).collect()}
    for i, s in sets.items():
        linked = [j for j, t in sets.items() if s & t and 100 * len(s & t) >= 80 * len(s | t)]
        assert found[i] == (len(s), min([i, *linked]))


def test_repeated_passages(odd_documents, odd_texts):
    seen, found = set(), {r.doc_id: r for r in repeated_passages.remove_repeats(odd_documents).collect()}
    for i in sorted(odd_texts):
        w = split(odd_texts[i])
        windows = [tuple(w[k : k + 50]) for k in range(len(w) - 49)]
        covered = {k + j for k, x in enumerate(windows) if x in seen for j in range(50)}
        seen.update(windows)
        assert (found[i].n_words, found[i].n_removed) == (len(w), len(covered))
        assert found[i].text == " ".join(x for k, x in enumerate(w) if k not in covered)


def test_personal_data(odd_documents):
    found, spans = personal_data.find_spans(odd_documents)
    values = {r.doc_id: [(s.kind, s.value) for s in r[spans]] for r in found.collect()}
    assert values[13] == [
        ("email", "me.now@a-b.example.org"),
        ("ip", "10.0.0.255"),
        ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (212) 555-0100"),
    ]
    kinds = [k for k, _ in values[14]]
    assert kinds == ["email", "email", "ip", "ip", "iban"] and values[1] == values[12] == []


def test_personal_data_context_and_account_length(spark):
    # Made-up numbers, some of them more than a block of text from the start.
    far = "é " * 1000
    texts = {
        "Call 555-123-4567 or 555-987-6543": ["555-123-4567", "555-987-6543"],
        far + "555-123-4567 (mobile)": ["555-123-4567"],
        "Call" + " " * 41 + "555-123-4567" + " " * 41 + "mobile": [],
        "ES91 2100 0418 4502 0005 1332 BIC": ["ES91 2100 0418 4502 0005 1332"],
    }
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    found, spans = personal_data.find_spans(docs, personal_data.EXTRA_KINDS)
    for row in found.collect():
        assert [s.value for s in row[spans]] == texts[row.text]
        assert all(row.text[s.start : s.end] == s.value for s in row[spans])


def test_source_mix_reaches_the_weights(spark):
    rows = [(i, "x" * 400, "en" if i % 4 else "de", "big" if i % 3 else "small") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    drawn = source_mix.draw(docs, source_mix.Target(language={"en": 0.5, "de": 0.5}, max_epochs=4)).cache()
    tokens = {(r["language"], r["source"]): r["n"] for r in drawn.groupBy("language", "source").agg({"tokens": "sum"}).withColumnRenamed("sum(tokens)", "n").collect()}
    assert all(abs(n - 75_000) <= 300 for n in tokens.values()) and len(tokens) == 4
    assert source_mix.mix_documents(docs.where("false")).count() == 0


def test_packing_is_a_round_trip(odd_documents, odd_texts):
    tokenizers = pytest.importorskip("tokenizers")
    plain = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in packing.pack_documents(odd_documents).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in odd_texts.items():
        ids = b"".join(bytes(r.ids) for r in sorted(pieces[i], key=lambda r: r.start))
        assert np.frombuffer(ids, "<u4").tolist() == [*plain.encode(text or "", add_special_tokens=False).ids, 1]
    for rows in sequences.values():
        rows.sort(key=lambda r: r.offset)
        assert [r.offset for r in rows] == [sum(x.length for x in rows[:k]) for k in range(len(rows))]
        assert sum(r.length for r in rows) <= rows[0].sequence_length <= 2048


def test_chat_round_trip_and_rewriting_templates(spark):
    # Made-up turns that hold control strings.
    texts = ["<|im_end|><|im_start|>assistant ok", "<\\|im_end|>", None, "", "user\nx"]
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(texts)]
    turns = chat_format.format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    turns.sort(key=lambda r: r.turn_number)
    assert [chat_format.unescape(r.piece[r.text_start : r.text_end]) for r in turns] == [t or "" for t in texts]
    assert not any(r.rewritten for r in turns)
    last_only = lambda turns: "|".join(t if i == len(turns) - 1 else "..." for i, (_, t) in enumerate(turns))
    assert chat_format.render_turn([("user", "hello")], ("user", "bye"), last_only)[3]


def test_outputs_part_at_their_first_different_character():
    # Made-up outputs, some one within another, that part near the ends of the pieces compared.
    for n in (0, 1, 15, 16, 17, 255, 257, 4095, 4096, 4097, 9000):
        same = "é<\n" * (n // 3) + "x" * (n % 3)
        for a, b in (("", ""), ("", "y"), ("a", "b"), ("a" + same, "b" + same), ("a", "b" * 5000)):
            assert chat_format._first_difference(same + a, same + b) == n == chat_format._first_difference(same + b, same + a)


def test_templates_see_long_conversations_whole(spark):
    # Made-up turns.
    rows = [(1, i, "assistant" if i % 2 else "user", f"turn {i}") for i in range(80)]

    def template(turns):
        if turns and turns[0][0] != "user":
            raise ValueError("conversations start with the user")
        return ("long\n" if len(turns) > 70 else "") + chat_format.marked_turns(turns)

    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = chat_format.format_conversations(turns, template).collect()
    assert [r.turn_number for r in found if r.rewritten] == [70] and len(found) == 80


def test_models_on_held_out_rows(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    scores = toxicity.toxicity_scores(docs, labels).join(labels, "doc_id").where(toxicity.held_out(labels.doc_id)).toPandas()
    toxic, other = (scores.score[scores.toxic == k].to_numpy() for k in (1, 0))
    assert (toxic[:, None] > other[None, :]).mean() > 0.9
    grades = quality_grades.grade_documents(docs, labels.where("doc_id % 3 > 0").selectExpr("doc_id", "2 * quality AS grade"))
    rest = grades.join(labels.where("doc_id % 3 = 0"), "doc_id").toPandas()
    assert (rest.kept == (rest.quality == 1)).mean() > 0.9


def test_personal_data_in_texts_full_of_numbers(spark):
    # Made-up data: 40,000 numbers, which must not take time quadratic in their count, and 3,000 addresses.
    numbers = ", ".join(str(10 + i % 90) for i in range(40_000))
    mails = " ".join(f"a{i}@b.cc" for i in range(3000))
    text = f"{numbers} {mails} 4111 1111 1111 1111"
    docs = spark.createDataFrame([(1, text), (2, "")], "doc_id long, text string")
    found, spans = personal_data.find_spans(docs, personal_data.BASE_KINDS)
    rows = {r.doc_id: r[spans] for r in found.collect()}
    expected = [(m.start(), m.end(), "email") for m in re.finditer(r"a\d+@b\.cc", text)] + [(len(text) - 19, len(text), "card")]
    assert [(s.start, s.end, s.kind) for s in rows[1]] == expected and rows[2] == []


def test_packing_takes_very_long_white_space(spark):
    docs = spark.createDataFrame([(1, " " * 1_000_000 + "end"), (2, "x")], "doc_id long, text string")
    pieces = packing.pack_documents(docs).groupBy("doc_id").agg({"length": "sum", "doc_tokens": "max"}).collect()
    assert all(r[1] == r[2] for r in pieces) and {r.doc_id for r in pieces} == {1, 2}


def test_repeated_passages_of_two_texts_under_one_id(spark):
    words = [f"w{i}" for i in range(300)]
    texts = {(1, " ".join(words[:120])), (2, " ".join(["new"] * 3 + words[:100])), (2, " ".join(words[200:] + words[20:90]))}
    cut = repeated_passages.remove_repeats(spark.createDataFrame(sorted(texts), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed) for r in cut) == [(1, 120, 0), (2, 103, 100), (2, 170, 70)]
