"""Token operators against the tokenizer libraries, and packing against its rules. All texts are made up."""

import os
import random
import time
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import sentencepiece
import tokenizers

from roadlens.llm.bin_patterns import dominant_partners, pack_histogram
from roadlens.llm.packing import pack_pieces, packed_sequences, token_pieces
from roadlens.llm.sampled_pieces import PieceSampler, decode_pieces, encode_pieces
from roadlens.llm.token_counts import count_tokens
from pyspark.sql import functions as F

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, WORDS, PIECES = (os.path.join(FOLDER, x) for x in (
    "byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"))
TEXTS = [
    None, "", " ", "\n\n", "a", "Plain words, and more words.", "two  spaces\t\ttabs \n lines\r\n\r\nend ", "don't WE'LL",
    "naïve Straße ÉTÉ 東京タワー 123,456", "no break    spaces", "áé ́x",
    "end <|endoftext|>  <|ENDOFTEXT|> more", "\x1c\x1d odd \x85 controls", chr(0x2581) + " a " + chr(0x2581), "x" * 3000,
    "long text " * 3000, "Plain words, and more words."]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, "clash") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")


def test_counts_equal_the_library_and_are_stored_once(spark, documents, tmp_path):
    library, cache = tokenizers.Tokenizer.from_file(BYTES), str(tmp_path / "cache")
    expected = [len(library.encode(text or "", add_special_tokens=False).ids) for text in TEXTS]
    for _ in range(2):
        rows = count_tokens(documents, cache, BYTES).orderBy("doc_id").collect()
        assert [x["n_tokens"] for x in rows] == expected
        assert [x["over_limit"] for x in rows] == [x > 1024 for x in expected]
        assert [x["n_bytes"] for x in rows] == [len((text or "").encode()) for text in TEXTS]
        assert spark.read.parquet(cache).count() == len({text or "" for text in TEXTS})


def test_stored_counts_are_used(spark, documents, tmp_path):
    cache = str(tmp_path / "cache")
    count_tokens(documents, cache, BYTES).count()
    changed = str(tmp_path / "changed")
    spark.read.parquet(cache).withColumn("n_tokens", F.lit(7).cast("long")).write.parquet(changed)
    assert {x["n_tokens"] for x in count_tokens(documents, changed, BYTES).collect()} == {7}


def test_pieces_equal_the_library_and_sequences_hold_them(documents):
    library = tokenizers.Tokenizer.from_file(WORDS)
    pieces = token_pieces(documents, WORDS, capacity=50)
    packed = pack_pieces(pieces, capacity=50)
    rows = packed.toPandas().sort_values(["doc_id", "piece"])
    for number, text in enumerate(TEXTS):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = rows[rows["doc_id"] == number]
        assert b"".join(own["ids"]) == ids.tobytes()
        assert own["start"].tolist() == list(range(0, len(ids), 50))
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]]
        assert sequence["length"].sum() <= 50
    whole = packed_sequences(packed).toPandas()
    assert sum(map(len, whole["ids"])) == 4 * rows["length"].sum() and len(whole) == rows["sequence_id"].nunique()


def test_packing_an_empty_table(documents):
    assert pack_pieces(token_pieces(documents.limit(0), WORDS)).count() == 0


def _fewest_bins(items, capacity):
    """Exact number of bins, by trying all sets beside the largest item."""
    if not items:
        return 0
    largest, rest = items[0], items[1:]
    best = len(items)
    for size in range(len(rest) + 1):
        for chosen in combinations(range(len(rest)), size):
            if largest + sum(rest[i] for i in chosen) <= capacity:
                left = [x for i, x in enumerate(rest) if i not in chosen]
                best = min(best, 1 + _fewest_bins(left, capacity))
    return best


def test_histogram_packing_is_whole_and_near_the_optimum():
    rng = np.random.default_rng(4)
    for _ in range(60):
        items = sorted(rng.integers(1, 13, rng.integers(1, 8)).tolist(), reverse=True)
        bins = pack_histogram(np.bincount(items, minlength=13), 12)
        packed = [x for count, pattern in bins for x, each in pattern for _ in range(each * count)]
        assert sorted(packed, reverse=True) == items
        assert all(sum(x * each for x, each in pattern) <= 12 for _, pattern in bins)
        assert sum(count for count, _ in bins) <= _fewest_bins(items, 12) + 1


def test_dominant_sets_never_cost_a_bin():
    rng = np.random.default_rng(5)
    fixed = 0
    for _ in range(150):
        items = sorted(rng.integers(1, 13, rng.integers(2, 8)).tolist(), reverse=True)
        others = dominant_partners(np.bincount(items, minlength=13), items[0], 12)
        if others is None:
            continue
        left = items[1:]
        for x in others:
            left.remove(x)
        fixed += 1
        assert 1 + _fewest_bins(left, 12) == _fewest_bins(items, 12)
    assert fixed > 50


def test_pieces_without_dropout_equal_the_library():
    library, sampler = sentencepiece.SentencePieceProcessor(model_file=PIECES), PieceSampler(PIECES, 0.0, 0, 1)
    for text in TEXTS:
        if text and chr(0x2581) not in text:
            assert sampler.encode(text).tolist() == library.encode(text)


def test_each_occurrence_draws_its_own_merges():
    text = " ".join(["segmentation"] * 4000)
    sampler = PieceSampler(PIECES, 0.1, 1)
    ids = sampler.encode(text)
    cuts = Counter("".join(" " if sampler.raw[i].startswith(b" ") else "|" for i in ids).split(" ")[1:])
    assert len(cuts) > 2 and sampler.decode(ids) == text
    # What is remembered of other texts does not change the ids.
    assert PieceSampler(PIECES, 0.1, 1, 0).encode(text).tolist() == sampler.encode(text).tolist() == ids.tolist()


def test_merges_are_skipped_as_often_as_the_dropout_says():
    # The two letters join in one merge, or stay apart when it is skipped.
    sampler = PieceSampler(PIECES, 0.1, 1)
    joined = sampler.encode("\n".join(["in"] * 20_000))
    whole = sum(sampler.raw[i] == b"in" for i in joined)
    assert abs(whole / 20_000 - 0.9) < 0.01


def test_sampling_takes_little_longer_than_the_library():
    letters = random.Random(3)
    texts = [" ".join("".join(letters.choices("aeiounrstl", k=8)) for _ in range(500)) for _ in range(100)]
    library, sampler = sentencepiece.SentencePieceProcessor(model_file=PIECES), PieceSampler(PIECES, 0.1, 1)
    seconds = []
    for encode in (library.encode, sampler.encode):
        start = time.process_time()
        for text in texts:
            encode(text)
        seconds.append(time.process_time() - start)
    assert seconds[1] < 3 * seconds[0]


def test_dropout_varies_by_seed_and_decodes_losslessly(documents):
    first, again, other = (encode_pieces(F.col("text"), PIECES, 0.3, seed) for seed in (1, 1, 2))
    rows = documents.select("text", first.alias("a"), again.alias("b"), other.alias("c"),
                            decode_pieces(first, PIECES).alias("back")).collect()
    assert all(x["a"] == x["b"] and x["back"] == (x["text"] or "") for x in rows)
    assert any(x["a"] != x["c"] for x in rows)
