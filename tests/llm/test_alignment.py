"""Aligned tokens against a plain version, for texts that stress either tokenizer."""

import hashlib
import os
import random
from collections import Counter

import pytest

from navspark.llm import alignment
from tests.llm import brute

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
ODD = [
    *brute.ODD_TEXTS, "a  b", "  lead", "tail ", "tail  ", " ", "\n", "<s> hi </s> <|endoftext|> <unk>", "▁x is a piece mark", "ﬁ １ é\n\nq\tz",
    "\x00a", "x  y  z", "it's we'll 'tis", "日本語 のテキスト", "🙂🙂 ok", "a b   c", "word" * 900, "<0x41> <0x0A>", "\x7f \x7f",
]


@pytest.fixture(scope="module")
def tokenizers():
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    return first, sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))


def spans(ids, texts):
    out, at = [], 0
    for i, b in zip(ids, texts):
        out.append((i, at, at + len(b)))
        at += len(b)
    return out


def aligned(text, tokenizers):
    """Links as (a, b), and the groups written out; None for a text without tokens. Encodes the text as a whole."""
    first, second = tokenizers
    if not text:
        return None
    whole = (" " + text).encode()
    letters = alignment._byte_of_letter()
    code = first.encode(" " + text, add_special_tokens=False)
    a = spans(code.ids, [bytes(letters[c] for c in t) for t in code.tokens])
    ids = second.encode(text)
    pieces = [second.id_to_piece(i) for i in ids]
    pieces = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids, pieces)]
    b = spans(ids, pieces)
    if b"".join(pieces) != whole:
        return None
    links = [(x, y) for x, s, e in a for y, t, f in b if s < f and t < e]
    ends, groups, last = sorted({e for *_, e in a} & {e for *_, e in b}), [], 0
    for end in ends:
        sides = (",".join(str(i) for i, s, e in side if last <= s and e <= end) for side in (a, b))
        groups.append("|".join(sides))
        last = end
    return len(a), len(b), groups, links


@pytest.mark.parametrize("frequent", [alignment.FREQUENT_PAIRS, 40, 0])
def test_equals_encoding_whole_texts(spark, tokenizers, frequent):
    rng = random.Random(4)
    texts = [*ODD, *(brute.prose(rng, 60) for _ in range(20)), *ODD[:5]]
    rows = [(None if i == 3 else i // 2, t, 7, "x") for i, t in enumerate(texts)]
    got = alignment.align_tokens(spark.createDataFrame(rows, "doc_id long, text string, n_a int, row string"), frequent_pairs=frequent).collect()
    want, counts = [aligned(t, tokenizers) for t in texts], Counter()
    for w in want:
        counts.update(w[3] if w else [])
    best = {b: max(n for (_, y), n in counts.items() if y == b) for _, b in counts}
    expected = []
    for (doc_id, *_), w in zip(rows, want):
        if w is None:
            expected.append((str(doc_id), 0, 0, 0, 0, 0, 0, ""))
            continue
        n_a, n_b, groups, links = w
        figures = len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links)
        expected.append((str(doc_id), n_a, n_b, len(groups), *figures, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    assert sorted((str(r[0]), *r[1:]) for r in got) == sorted(expected)


def test_without_documents(spark):
    assert alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string")).collect() == []
