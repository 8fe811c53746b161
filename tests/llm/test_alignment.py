"""Token alignment against a byte-by-byte comparison of both encodings."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from clickwise.llm import alignment, jobs


def expected(rows: list[tuple[int | None, str | None]]) -> list[tuple]:
    """The job's result by plain Python over every pair of tokens."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    visible = sorted(ByteLevel.alphabet())
    plain = [b for b in range(256) if chr(b) in visible]
    byte_of = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in plain)}

    def spans(tokens: list[bytes]) -> list[tuple[int, int]]:
        ends = [sum(map(len, tokens[: i + 1])) for i in range(len(tokens))]
        return list(zip([0, *ends], ends))

    found, documents = [], Counter()
    for doc_id, text in rows:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        a_bytes = [bytes(byte_of[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
            found.append((doc_id, [], [], [], ""))
            continue
        a_spans, b_spans = spans(a_bytes), spans(b_bytes)
        links = [(x, y) for x, (s, e) in zip(a, a_spans) for y, (t, f) in zip(b, b_spans) if s < f and t < e]
        cuts = sorted({e for _, e in a_spans} & {e for _, e in b_spans})
        inside = lambda ids, spans, low, high: ",".join(str(i) for i, (_, e) in zip(ids, spans) if low < e <= high)
        groups = ";".join(f"{inside(a, a_spans, x, y)}|{inside(b, b_spans, x, y)}" for x, y in zip([0, *cuts], cuts))
        documents.update(set(links))
        found.append((doc_id, a, b, links, groups))
    most = {}
    for (x, _), n in documents.items():
        most[x] = max(n, most.get(x, 0))
    return [(doc_id, len(a), len(b), groups.count(";") + 1 if groups else 0, len(links), sum(documents[k] == most[k[0]] for k in links), sum(documents[k] for k in links),
             groups and hashlib.sha256(groups.encode()).hexdigest()) for doc_id, a, b, links, groups in found]


def test_alignment_equals_brute_force(spark, sf_small, tmp_path, monkeypatch):
    rng = random.Random(3)
    mixed = lambda n: "".join(rng.choices("aeiou nrst THE.,'\n\t 019é中🙂<|>_▁", k=n))  # made-up text with signs that the tokenizers treat differently
    rows = [(i, mixed(rng.randrange(1, 300))) for i in range(40)] + [(50, None), (51, ""), (52, " "), (53, "<|endoftext|> </s><unk>"), (53, "x"), (None, "x"), (54, "ab " * 900)]
    rows += [(100 + i, r.text[:500]) for i, r in enumerate(spark.read.parquet(f"{sf_small}/documents.parquet").where("text IS NOT NULL").limit(20).collect())]
    spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id bigint, text string, pairs int").write.parquet(f"{tmp_path}/documents.parquet")
    whole = expected(rows)
    sort = lambda found: sorted(map(tuple, found), key=str)
    assert sort(jobs.run_token_alignment(spark, str(tmp_path)).collect()) == sort(whole)
    monkeypatch.setattr(alignment, "AT_ONCE", 900)
    monkeypatch.setattr(alignment, "COMMON_PAIRS", 40)
    assert sort(jobs.run_token_alignment(spark, str(tmp_path)).collect()) == sort(whole)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert alignment.with_pair_counts(alignment.align_tokens(docs), "doc_id").count() == 0
