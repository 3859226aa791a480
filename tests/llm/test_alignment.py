"""Token alignment against a plain version that looks at one text at a time."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from parcelstar.llm.alignment import aligned_tokens


def plain(text: str | None, a: Tokenizer, b: SentencePieceProcessor) -> tuple[list[int], list[int], list[tuple[list[int], list[int]]]]:
    """Tokens on either side, and those of each group, from the offsets that the libraries report."""
    if not text:
        return [], [], []
    whole = " " + text
    size = len(whole.encode())
    of_a, of_b = a.encode(whole, add_special_tokens=False).ids, b.encode(text)
    bytes_a = [len(a.id_to_token(i)) for i in of_a]  # a letter for each byte
    bytes_b = [1 if b.is_byte(i) else len(b.id_to_piece(i).replace("▁", " ").encode()) for i in of_b]
    if b.decode(of_b) != text or sum(bytes_b) != size or sum(bytes_a) != size:
        return [], [], []
    groups, left, right = [], [], []
    i = j = end_a = end_b = 0
    while i < len(of_a) or j < len(of_b):
        if end_a <= end_b and i < len(of_a):
            left.append(of_a[i])
            end_a, i = end_a + bytes_a[i], i + 1
        else:
            right.append(of_b[j])
            end_b, j = end_b + bytes_b[j], j + 1
        if end_a == end_b:
            groups.append((left, right))
            left, right = [], []
    return of_a, of_b, groups


def test_alignment_equals_plain_version(spark, tokenizer_dir):
    files = [os.path.join(tokenizer_dir, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    # Made-up texts with odd spacing, rare characters and the tokenizers' own special strings.
    some = ["the", "ing", "tion", " ", " ", " ", " ", "  ", "\n", "\t", "é", "中文", "\U0001f600", "'s",
            "<|endoftext|>", "<s>", "1", "23", "...", " ", "\x00", "\r\n", "<0x0A>", "Word", "word"]
    pick = random.Random(7)
    texts = ["".join(pick.choices(some, k=pick.randint(0, 30))) for _ in range(400)]
    texts += [None, "", " ", "a", "same text", "same text", "x" * 3000, "long text " * 20_000]
    table = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_a int").repartition(5)
    found = {r["doc_id"]: tuple(r)[1:] for r in aligned_tokens(table, *files).collect()}

    aligned = [plain(t, a, b) for t in texts]
    links = [Counter((x, y) for left, right in groups for x in left for y in right) for _, _, groups in aligned]
    held = Counter(pair for of_text in links for pair in of_text)
    most = Counter()
    for (x, _), n in held.items():
        most[x] = max(most[x], n)
    for i, ((of_a, of_b, groups), of_text) in enumerate(zip(aligned, links)):
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        assert found[i] == (
            len(of_a), len(of_b), len(groups), sum(of_text.values()),
            sum(n for (x, y), n in of_text.items() if held[x, y] == most[x]),
            sum(n * held[pair] for pair, n in of_text.items()),
            hashlib.sha256(written.encode()).hexdigest() if groups else ""), texts[i]
    assert len(found) == len(texts)
    assert aligned_tokens(table.limit(0), *files).count() == 0
