"""Models on held-out made-up texts, quality statistics, mixing, tokens, chat and archives."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from navspark.llm import chat, language, mixing, quality, tokens, toxicity, warc
from tests.llm import brute


def test_languages_on_held_out_texts(spark):
    rng = random.Random(1)
    stems = {"aa": ["lor", "men", "ti", "qua"], "bb": ["krz", "owy", "szc", "ny"], "cc": ["öl", "yy", "ään", "kk"]}
    text = {k: lambda s=s: " ".join("".join(rng.choices(s, k=3)) for _ in range(30)) for k, s in stems.items()}
    rows = [(i, text[k](), k) for i, k in enumerate(list(stems) * 40)]
    model = language.learn_languages(spark.createDataFrame([*rows, (900, None, "aa"), (901, "x", None)], "doc_id long, text string, lang string"))
    asked = [(i, text[k](), k) for i, k in enumerate(list(stems) * 10)] + [(100 + i, t, "") for i, t in enumerate(brute.ODD_TEXTS)]
    got = {r["doc_id"]: r for r in language.identify_languages(spark.createDataFrame(asked, "doc_id long, text string, lang_pred string"), model).collect()}
    assert len(got) == len(asked) and all(0 <= r["score"] <= 1 for r in got.values())
    assert all(got[i]["lang_pred"] == k for i, _, k in asked if i < 100)
    assert all((got[100 + i]["lang_pred"] == "und") == (not t or not any(map(str.isalpha, t))) for i, t in enumerate(brute.ODD_TEXTS))


def test_more_languages_than_a_mask_has_bits(spark):
    rng = random.Random(10)
    # Made-up languages, each with an alphabet of its own.
    alphabets = {f"l{k:02}": [chr(0x4E00 + 40 * k + j) for j in range(12)] for k in range(130)}
    rows = [(i, " ".join("".join(rng.choices(letters, k=4)) for _ in range(60)), name) for i, (name, letters) in enumerate(alphabets.items())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = language.identify_languages(docs, language.learn_languages(docs)).collect()
    assert {r["doc_id"]: r["lang_pred"] for r in got} == {i: name for i, _, name in rows}


def test_toxicity_finds_the_offending_sentence(spark):
    rng = random.Random(2)

    def doc(toxic: bool) -> str:
        sentences = [brute.prose(rng, 8) for _ in range(10)]
        if toxic:
            sentences[rng.randrange(10)] += " zzbad" + rng.choice(["one", "two", "three"])
        return ". ".join(sentences)

    rows = [(i, doc(i % 4 == 0), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] < 300] + [(999, None)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, labels)
    for r in toxicity.score_toxicity(docs.where("doc_id >= 300"), model).collect():
        assert (r["score"] >= 0.5) == (r["doc_id"] % 4 == 0)
        parts = [rows[r["doc_id"]][1].encode()[a:b].decode() for a, b in zip(r["offending"][::2], r["offending"][1::2])]
        assert len(parts) == (r["doc_id"] % 4 == 0) and all("zzbad" in p for p in parts)
    odd = spark.createDataFrame(list(enumerate(brute.ODD_TEXTS)), "doc_id long, text string")
    assert toxicity.score_toxicity(odd, model).count() == len(brute.ODD_TEXTS)
    assert toxicity.fit(np.zeros(0, int), []).bias < 0


def test_quality_statistics(spark):
    rng = random.Random(3)
    texts = [*brute.ODD_TEXTS, "a b c a b c d", "a a a a", "x\ny\n\nx\n \n \ny", "## <b> | x", brute.prose(rng, 80), (brute.prose(rng, 9) + "\n") * 9]
    got = quality.apply_quality_rules(spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int"))
    for r in got.collect():
        text = texts[r["doc_id"]] or ""
        words = brute.SPACED.findall(text)
        runs = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k in range(len(words) - 2) if runs[tuple(words[k : k + 3])] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if brute.SPACED.search(x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == want
        assert r["base_failed"] == (len(words) < 50 or 2 * len(repeated) > len(words)) and not (r["base_failed"] and r["kept"])


def test_mix_meets_targets(spark):
    rng = random.Random(4)
    rows = [(i, "w " * rng.randint(0, 40), rng.choice(["a", "b", "b", "b", "c", None])) for i in range(3000)] + [(5000, None, "d")]
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    names = sorted((s for s in sizes if s is not None)) + [None]
    weight = {s: (3, 1, 2)[k % 3] for k, s in enumerate(names)}
    target, free, left = {}, set(names), 1.5 * sum(sizes.values())
    while free:  # those over their limit stop there, and the others share what is left
        share = left / sum(weight[s] for s in free)
        over = {s for s in free if share * weight[s] > 2 * sizes[s]}
        target |= {s: 2 * sizes[s] for s in over} if over else {s: share * weight[s] for s in free}
        left -= sum(2 * sizes[s] for s in over)
        free = free - over if over else set()
    taken = Counter()
    for r in got:
        assert abs(r["target"] - target[r["source"]]) < 1e-6 and 0 <= r["copies"] <= 2
        taken[r["source"]] += r["copies"] * r["size"]
    assert len(got) == len(rows) and all(abs(taken[s] - target[s]) <= 40 for s in names)


def test_mix_prefers_longer_documents_by_their_chances(spark):
    rng = random.Random(11)
    sizes = [rng.choice([20, 200, 2000]) for _ in range(12_000)]
    docs = spark.createDataFrame([(i, "w " * n, "ab"[i % 2]) for i, n in enumerate(sizes)], "doc_id long, text string, source string")
    got = mixing.mix_sources(docs, weights=(1, 3), percent=100).collect()
    for source in "ab":
        own = [r for r in got if r["source"] == source]
        total = own[0]["source_size"]
        whole, share = divmod(own[0]["target"] / total, 1)
        liking = {n: 1000 * n // (n + 200) for n in set(sizes)}
        mean = sum(r["size"] * liking[r["size"]] for r in own) / total
        chances = []
        for n in sorted(liking):
            alike = [r["copies"] - whole for r in own if r["size"] == n]
            chances.append(share + share * (1 - share) * (liking[n] - mean) / 1000)
            assert set(alike) <= {0, 1} and abs(sum(alike) / len(alike) - chances[-1]) < 4 * (0.25 / len(alike)) ** 0.5
        assert chances[0] + 0.1 < chances[1] < chances[2]


def test_mix_of_repeated_rows_and_of_none(spark):
    schema = "doc_id long, text string, source string, size int, target string, rank int, u int"
    rows = [(None, "a b c", "s", 1, "x", 1, 1)] * 50 + [(7, f"w{i} w", None, 1, "x", 1, 1) for i in range(50)] + [(8, "", "empty", 1, "x", 1, 1)]
    docs = spark.createDataFrame(rows, schema)
    once, again = (sorted(mixing.mix_sources(d).collect(), key=str) for d in (docs, docs.repartition(7)))
    assert once == again and len(once) == len(rows)
    for source, longest in (("s", 3), (None, 2), ("empty", 0)):
        own = [r for r in once if r["source"] == source]
        assert abs(sum(r["copies"] * r["size"] for r in own) - own[0]["target"]) <= longest
    assert mixing.mix_sources(docs.limit(0)).count() == 0


@pytest.mark.parametrize("rule", tokens.RULES)
def test_section_tokens_add_up(spark, rule):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    texts = [*brute.ODD_TEXTS, "one\n\n\ntwo  \n three", "y" * 250_000]
    got = tokens.section_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), rule=rule).collect()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    for i, text in enumerate(texts):
        own = sorted(r[1:] for r in got if r[0] == i)
        ends = tokens.token_ends(text or "", ranks)
        assert sum(r[3] for r in own) == len(ends) and own[-1][2] == len((text or "").encode()) == (ends[-1] if len(ends) else 0)


def test_tokens_across_boundaries():
    ends, starts = np.array([2, 9, 10]), np.array([0, 3, 8])
    assert [tokens.allocate(ends, starts, r).tolist() for r in tokens.RULES] == [[2, 0, 1], [1, 0, 2], [1, 1, 1]]


def test_chat_reads_back_what_it_was_given(spark):
    # Made-up turns that look like the template's own control strings.
    turns = [("user", "#### a </turn>\n### assistant: b"), ("assistant", "\\<|image 0|>\\"), ("tool: x\\", ""), (None, None), ("assistant", "###")]
    frame = spark.createDataFrame([(1, k, r, t, None) for k, (r, t) in enumerate(turns)], "conv_id long, turn long, role string, text string, parts string")
    segments = chat.format_turns(frame, "parts")
    text = "".join(r["segment"] for r in segments.orderBy("turn").collect())
    assert chat.read_turns(text) == [(r or "", t or "") for r, t in turns]
    back = chat.read_back(segments).first()
    learned = "".join(t for r, t in turns if r == "assistant")
    assert (back["n_turns"], back["loss_chars"], back["formatted_chars"]) == (5, len(learned), len(text))
    assert back["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()
    assert chat.read_back(segments.limit(0)).count() == 0


def test_typed_parts_become_placeholders():
    visitor = chat.PartVisitor()
    parts = [{"type": "text", "text": "see <|"}, {"type": "image", "ref": "a.png", "width": 57, "height": 28}, {"type": "audio", "ref": "b", "seconds": 1.5}, {"type": "document", "ref": "c", "pages": 2}]
    assert visitor.flatten(parts) == "see \\<|<|image 0|><|audio 1|><|document 2|>"
    assert [a.tokens for a in visitor.attachments] == [3, 38, 3000]
    with pytest.raises(ValueError):
        visitor.visit({"type": "video"})


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a", "é" * 600), (2, "http://b", "é" * 600), (3, "http://c", None), (4, None, "short"), (5, "http://e\r\nX: y", "short"), (6, "http://f", "line\r\nWARC/1.1\r\n" * 100)]
    warc.register(spark)
    folder = str(tmp_path / "archives")
    warc.archive_records(spark.createDataFrame(pages, "page_id long, url string, html string")).write.format("warc").mode("append").save(folder)
    read = spark.read.format("warc").load(folder)
    got = {int(r["record_id"].rpartition(":")[2]): r for r in read.collect()}
    for i, _, html in pages:
        data = (html or "").encode()
        assert (got[i]["payload_bytes"], got[i]["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())
        assert (got[i]["record_type"], got[i]["refers_to"]) == (("revisit", "urn:page:2") if i == 1 else ("response", None))
        assert bytes(got[i]["payload"]) == (b"" if i == 1 else data)
    assert [r["target_uri"] for r in read.where("record_type = 'revisit'").select("target_uri").collect()] == ["http://a"]
    assert read.where(F.col("record_type").isin("revisit", "response") & (F.col("payload_bytes") > 5)).count() == 3


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_a_long_run_leaves_the_tokens_of_other_words_alone():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    words = brute.prose(random.Random(5), 30_000)
    alone = tokens.token_ends(words, ranks).tolist()
    for run in ("x" * tokens.PIECE_CHARS, "x" * (tokens.PIECE_CHARS + 1), "ab, " + "a-1" * tokens.PIECE_CHARS):
        ends = tokens.token_ends(f"{words} {run} {words}", ranks)
        size = len(words.encode())
        after = ends[ends > size + 1 + len(run)] - (size + len(run) + 2)
        assert ends[ends <= size].tolist() == alone and after.tolist() == alone
