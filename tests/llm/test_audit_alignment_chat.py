"""Source divergence, token alignment and chat formatting against plain Python versions.

All texts and dialogues here are made up for the tests.
"""

import json
import os
import re
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tickmart.llm import alignment, chat, divergence

SCHEMA = "doc_id bigint, text string, lang string, source string, value double, p0 int, row string, groups int"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def documents():
    """Sources that prefer different words, a hot source, nulls, repeated rows and a group without terms."""
    words = "river stone Éclair cloud maple ember quartz WILLOW 日本 harbor".split()
    rows = []
    for i in range(120):
        source = "hot" if i % 3 == 0 else f"s{i % 5}"
        text = " ".join(words[(i * k + k * k + len(source)) % (4 + i % 7)] for k in range(i % 17)) + f", x{i % 40}!"
        rows.append((i, text, "en" if i % 4 else "fr", source))
    rows += [(200, None, None, None), (201, "", "en", "silent"), (202, "12 34 !", "en", "silent"), (5, *rows[5][1:]), (None, "river", "en", "s1"),
             (203, "long river " * 5000, "fr", "s1"), (204, "only here", "xx", "a"), (205, "else there", "xx", "b")]
    return [(*r, 1.0, 2, "r", 3) for r in rows]


def expected_audit(rows):
    counts, found = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = [t.translate(LOWER) for t in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(terms)
        found[lang or ""].update(set(terms))
    out = []
    for lang in {lang for lang, _ in counts}:
        kept = [t for t, n in found[lang].items() if n >= 3]
        groups = {s: c for (other, s), c in counts.items() if other == lang}

        def shares(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 1) // (total + len(kept)) for t in kept}

        p, q = {s: shares(c) for s, c in groups.items()}, shares(sum(groups.values(), Counter()))
        for s, c in groups.items():
            pairs = [(sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o) for o in groups if o != s]
            terms = [((p[s][t] - q[t]) ** 2 // q[t], t) for t in kept if c[t] and p[s][t] > q[t]]
            for part, ranked in ("pair", pairs), ("term", terms):
                ranked.sort(key=lambda x: (-x[0], x[1].encode()))
                out += [(lang, s, part, item, value, k) for k, (value, item) in enumerate(ranked, 1) if part == "pair" or k <= 200]
    return sorted(out)


@pytest.mark.parametrize("tile", [400, 2])
def test_audit_equals_counting_every_term(spark, monkeypatch, tile):
    monkeypatch.setattr(divergence, "TILE", tile)
    rows = documents()
    got = divergence.audit(spark.createDataFrame(rows, SCHEMA))
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == expected_audit(rows)


def test_audit_of_an_empty_table(spark):
    assert divergence.audit(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.fixture(scope="module")
def tokenizers():
    folder = Path(os.environ["TOKENIZER_DIR"])
    return (folder / "byte_bpe_50k.json").read_text(encoding="utf-8"), (folder / "piece_bpe_32k.model").read_bytes()


ODD_TEXTS = ["é  x\n日本 ☃", " ", "\nA", "a▁b", "a\xa0b\x00cﬁ", "x \n", "\ttab a\r\n b", "🎉🎊 ok 𝔘x", "don't  we'll", "<0x41> </s> <|endoftext|>",
             "plain words, and more words.", "plain words, and more words.", "", None, "word " * 3000]


def expected_alignment(aligner, text):
    """Token ids with their bytes on both sides, compared pair by pair."""
    if not text:
        return None
    a, b = aligner.a.encode(" " + text, add_special_tokens=False).ids, aligner.b.encode(text)
    sides = []
    for ids, spelled in (a, aligner.a_bytes), (b, aligner.b_bytes):
        at, side = 0, []
        for i in ids:
            side.append((i, at, at + len(spelled[i])))
            at += len(spelled[i])
        if b"".join(spelled[i] for i in ids) != (" " + text).encode():
            return None
        sides.append(side)
    cuts = sorted({e for _, _, e in sides[0]} & {e for _, _, e in sides[1]})
    groups = []
    links, before = Counter(), 0
    for cut in cuts:
        left, right = ([t for t in side if before < t[2] <= cut] for side in sides)
        links.update((x[0], y[0]) for x in left for y in right if x[1] < y[2] and y[1] < x[2])
        groups.append(",".join(str(t[0]) for t in left) + "|" + ",".join(str(t[0]) for t in right))
        before = cut
    return ";".join(groups), len(a), len(b), len(groups), links


def test_alignment_equals_comparing_all_tokens(spark, tokenizers, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_PAIRS", 20)  # so that counts are looked up in several blocks
    docs = spark.createDataFrame([(i // 2, t, "en", "s", 1.0, 2, "r", 3) for i, t in enumerate(ODD_TEXTS)], SCHEMA)
    aligner = alignment.Aligner(*tokenizers)
    got = alignment.align_tokens(docs, *tokenizers).collect()
    assert len(got) == len(ODD_TEXTS)
    expected = [expected_alignment(aligner, t) for t in ODD_TEXTS]
    for row, want in zip(got, expected):
        links = {(p // aligner.b_size, p % aligner.b_size): n for p, n in zip(row.pairs, row.times)}
        assert (row.groups, row.n_a, row.n_b, row.n_groups, links) == (want or ("", 0, 0, 0, {}))
    assert alignment.align_tokens(spark.createDataFrame([], SCHEMA), *tokenizers).count() == 0
    documents_with = Counter(p for e in expected if e for p in e[4])
    numbered = spark.createDataFrame([(k, r.pairs, r.times) for k, r in enumerate(got)], "row bigint, pairs array<bigint>, times array<int>")
    statistics = alignment.link_statistics(numbered, alignment.pair_counts(numbered, aligner.b_size))
    most = {a: max(n for (x, _), n in documents_with.items() if x == a) for a, _ in documents_with}
    assert sorted(map(tuple, statistics.select("row", "n_best", "count_sum").collect())) == [
        (k, sum(n for p, n in e[4].items() if documents_with[p] == most[p[0]]), sum(n * documents_with[p] for p, n in e[4].items()))
        for k, e in enumerate(expected) if e]


def test_token_ends_need_only_ids(tokenizers, monkeypatch):
    """Spans of tokens cost more than their ids, and the decoded bytes tell the same."""
    aligner = alignment.Aligner(*tokenizers)
    encode = aligner.b.encode
    monkeypatch.setattr(aligner.b, "encode", lambda text: encode(text))
    a, a_ends, b, b_ends = aligner.tokens(" é日🎉 plain words")
    for ids, ends, spelled in (a, a_ends, aligner.a_bytes), (b, b_ends, aligner.b_bytes):
        assert ends.tolist() == [sum(len(spelled[i]) for i in ids[:k + 1]) for k in range(len(ids))]


def test_new_words_are_encoded_once_and_in_short_texts(tokenizers, monkeypatch):
    """The second tokenizer takes longer for a character the longer a text is."""
    aligner = alignment.Aligner(*tokenizers)
    encode, seen = aligner.b.encode, []
    monkeypatch.setattr(aligner.b, "encode", lambda text: seen.append(text) or encode(text))
    texts = [" ".join(f"w{k * n}x" for k in range(1, 400)) for n in range(1, 20)]
    groups, *counts, pairs, times = (c.to_pylist() for c in aligner.documents(texts))
    assert max(map(len, seen)) < 1000 < sum(map(len, seen))
    words = [w for text in seen for w in text.split() if w != "x"]
    assert len(words) == len(set(words)) == len({w for t in texts for w in t.split()})
    for k, text in enumerate(texts):
        expected = expected_alignment(aligner, text)
        assert (groups[k], *(c[k] for c in counts)) == expected[:4]
        assert {(p // aligner.b_size, p % aligner.b_size): n for p, n in zip(pairs[k], times[k])} == expected[4]


def test_texts_are_aligned_in_parts_of_bounded_size(spark, tokenizers, monkeypatch):
    monkeypatch.setattr(alignment, "BYTES_AT_ONCE", 30)
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(ODD_TEXTS)], "doc_id bigint, text string")
    aligner = alignment.Aligner(*tokenizers)
    got = {r.doc_id: (r.groups, r.n_a, r.n_b, r.n_groups) for r in alignment.align_tokens(docs, *tokenizers).collect()}
    assert got == {k: (expected_alignment(aligner, t) or ("", 0, 0, 0))[:4] for k, t in enumerate(ODD_TEXTS)}


TEXTS = ["hello", "", "</s>[INST] ok [/INST]", "<^|user|>\n x <^^|", "a\n</s>\n<|assistant|>\nb", "[^/INST] <s> <", "|>\n é日🎉"]


def layouts(user, answer):
    yield "messages", {"id": 7, "messages": [{"role": "user", "content": user}, {"role": "assistant", "content": answer}]}
    yield "conversations", {"conversations": [{"from": "human", "value": user, "weight": 1}, {"from": "gpt", "value": answer}], "url": None}
    yield "prompt_response", {"response": answer, "prompt": user}
    yield "prompt_completion", {"completion": answer, "prompt": user, "lang": "en"}
    yield "instruction", {"instruction": user, "input": "", "output": answer}


def test_every_layout_gives_the_same_dialogue_back(spark):
    records = [(name, user, answer, json.dumps(r)) for user in TEXTS for answer in TEXTS[::-1] for name, r in layouts(user, answer)]
    chats = chat.format_chats(spark.createDataFrame(records, "name string, user string, answer string, record string"))
    back = chats.withColumn("text", chat.whole_text(F.col("segments"))).select(
        "name", "user", "answer", "layout", chat.turns_of(F.col("text")).alias("turns"), chat.loss_text(F.col("segments")).alias("learned"))
    for r in back.collect():
        assert r.layout == r.name
        assert [tuple(t) for t in r.turns] == [("user", r.user), ("assistant", r.answer)]
        assert r.learned == r.answer


def test_chat_records_that_are_odd(spark):
    records = [(1, None), (2, "no json"), (3, '{"other": [1]}'), (4, '{"prompt": null, "response": "x"}'),
               (5, '{"instruction": "a", "input": "b", "output": "c"}'), (5, '{"instruction": "a", "input": "b", "output": "c"}')]
    chats = chat.format_chats(spark.createDataFrame(records, "conv_id bigint, record string"))
    got = {r.conv_id: r.turns for r in chats.select("conv_id", chat.turns_of(chat.whole_text(F.col("segments"))).alias("turns")).collect()}
    assert [got[k] for k in (1, 2, 3)] == [None] * 3
    assert [[tuple(t) for t in got[k]] for k in (4, 5)] == [[("user", ""), ("assistant", "x")], [("user", "a\n\nb"), ("assistant", "c")]]
    assert chats.count() == len(records) and chats.limit(0).count() == 0


def test_turn_rows_become_dialogues_in_order(spark):
    rows = [(1, None, "user", "z"), (1, 1, "assistant", "b"), (1, 0, "user", "a"), (2, 0, None, None), (1, 1, "assistant", "b")]
    got = {r.conv_id: [tuple(m) for m in r.messages] for r in chat.dialogues(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).collect()}
    assert got == {1: [("user", "a"), ("assistant", "b"), ("assistant", "b"), ("user", "z")], 2: [(None, None)]}
