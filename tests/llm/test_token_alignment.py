"""Token alignment against a plain search for common ends, with other tokenizer libraries' output."""

import hashlib
import os
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from shelfstat.llm import token_alignment
from shelfstat.llm.token_alignment import aligned_texts, read_model, token_groups
from shelfstat.llm.token_counts import read_vocabulary


def test_groups_break_where_no_token_reaches_across():
    a, b = token_groups(np.array([2, 5, 6, 9]), np.array([1, 5, 7, 9]))
    assert (a.tolist(), b.tolist()) == ([0, 0, 1, 1], [0, 0, 1, 1])
    a, b = token_groups(np.array([1, 2]), np.array([1, 2]))
    assert (a.tolist(), b.tolist()) == ([0, 1], [0, 1])


def _plain(texts):
    """Figures of every text, found by walking over the byte ends of both sides."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    aligned, counts = [], Counter()
    for text in texts:
        if not text or "▁" in text:
            aligned.append(None)
            continue
        whole = first.encode(" " + text, add_special_tokens=False)
        # A byte-level token has one character for each of its bytes.
        a_ends = np.cumsum([len(token) for token in whole.tokens]).tolist()
        pieces = [second.id_to_piece(i) for i in second.encode(text)]
        b_ends = np.cumsum([1 if p.startswith("<0x") else len(p.replace("▁", " ").encode()) for p in pieces]).tolist()
        a, b = list(zip(a_ends, whole.ids)), list(zip(b_ends, second.encode(text)))
        groups, links, before = [], [], 0
        for end in sorted(set(a_ends) & set(b_ends)):
            sides = [[i for at, i in side if before < at <= end] for side in (a, b)]
            groups.append("|".join(",".join(map(str, side)) for side in sides))
            links.append((sides[0][-1], sides[1][-1]))
            before = end
        counts.update(links)
        aligned.append((len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [
        (0, 0, 0, 0, 0, 0, "")
        if x is None
        else (*x[:3], len(x[3]), sum(counts[p] == best[p[1]] for p in x[3]), sum(counts[p] for p in x[3]), x[4])
        for x in aligned
    ]


def test_alignment_equals_a_plain_search(spark, monkeypatch):
    texts = [
        "The quick brown fox, naïve café.",
        "The quick brown fox, naïve café.",
        "  leading  and   inner spaces \n\t lines\r\n",
        "<|endoftext|> <s> </s> <unk> <0x41>",
        "日本語 и русский 😀 text\x00\x01",
        None,
        "",
        " ",
        "a▁b loses its sign",
        "the of and a " * 30,
        "x" * 500,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "pair long, text string").repartition(3)
    rows = aligned_texts(docs, read_vocabulary(), read_model(), key="pair").orderBy("pair").collect()
    assert [tuple(r)[1:] for r in rows] == _plain(texts)
    assert aligned_texts(docs.limit(0), read_vocabulary(), read_model(), key="pair").count() == 0


def test_words_are_aligned_alike_wherever_they_stand(monkeypatch):
    text = "Some words,  more   words: naïve \n\n and 12 345 others " * 40
    aligner = token_alignment.Aligner(read_vocabulary(), read_model())
    expected = aligner.align(text)
    assert sum(word[0] for word in expected) == len(aligner.a.ids(" " + text))
    assert sum(word[1] for word in expected) == len(aligner.b.ids(text))
    monkeypatch.setattr(token_alignment, "STRETCH", 50)
    monkeypatch.setattr(token_alignment, "HELD_WORDS", 5)
    assert aligner.align(text) == expected
    assert aligner.align(None) == aligner.align("") == aligner.align("fine and ▁ not") == []
