"""Page archives, vector codes and the audit of sources against plain computations. All rows are made up for the tests."""

import hashlib
import io
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from roadlens.llm import page_archives, source_divergence, vector_codes, warc_file
from roadlens.llm.count_tree import CountTree, row_distances
from roadlens.llm.entry_search import EntrySearch
from roadlens.session import scratch_path

PAGES = "page_id long, url string, html string, payload string, refers_to long"


def _html(number):
    rnd = random.Random(number)
    return f"<html><title>{number}</title>" + " ".join(rnd.choice(["água", "pão", "mar", "sol"]) for _ in range(300))


def test_archives_give_back_every_page(spark):
    texts = {n: _html(n) for n in range(200)} | {
        200: _html(3), 201: None, 202: "", 203: "x\r\n\r\nWARC/1.1\r\n", 204: "é" * 300_000, 205: _html(3), 207: "once"}
    rows = [(n, f"http://example.com/{n}?q=a b\r\n", text, "clash", 7) for n, text in texts.items()]
    rows += [(206, None, "no address", None, None), (None, "http://example.com/", _html(3), None, None)] + rows[-1:] * 2
    table = spark.createDataFrame(rows, PAGES)
    archives = page_archives.write_archives(page_archives.with_first_pages(table), scratch_path(spark, "archives"))
    found = page_archives.read_archives(archives).collect()
    assert len(found) == len(rows)
    assert {page["page_id"]: page["refers_to"] for page in found if page["refers_to"] is not None} == {
        200: 3, 205: 3, 202: 201}
    for page in found:
        text = (texts | {206: "no address", None: _html(3)})[page["page_id"]] or ""
        revisit = page["refers_to"] is not None
        assert page["record_type"] == ("revisit" if revisit else "response")
        assert page["payload"] == (None if revisit else text.encode())
        assert page["payload_bytes"] == len(text.encode())
        assert page["payload_digest"] == warc_file.payload_digest(text.encode())
    assert {page["url"] for page in found if page["page_id"] in (5, 206)} == {"http://example.com/5?q=a%20b%0D%0A", None}


def test_small_payloads_are_stored_again(spark):
    table = spark.createDataFrame([(1, "", "ab", "", 0), (2, "", "ab", "", 0), (3, "", "abc", "", 0), (4, "", "abc", "", 0)],
                                  PAGES)
    found = page_archives.with_first_pages(table, least_bytes=3).select("page_id", "refers_to").collect()
    assert dict(map(tuple, found)) == {1: None, 2: None, 3: None, 4: 3}


def test_no_pages_give_no_archive(spark):
    pages = page_archives.with_first_pages(spark.createDataFrame([], PAGES))
    archives = page_archives.write_archives(pages, scratch_path(spark, "archives"))
    assert archives.count() == 0 and page_archives.read_archives(archives).count() == 0


def test_full_archives_are_followed_by_others(spark, monkeypatch):
    monkeypatch.setattr(page_archives, "ARCHIVE_BYTES", 1)
    monkeypatch.setattr(warc_file, "SAMPLE_BYTES", 1)
    pages = page_archives.with_first_pages(spark.createDataFrame([(n, "", _html(n), "", 0) for n in range(9)], PAGES))
    archives = page_archives.write_archives(pages.coalesce(1), scratch_path(spark, "archives"))
    assert archives.agg(F.sum("records")).first()[0] == 9
    assert sorted(page["page_id"] for page in page_archives.read_archives(archives).collect()) == list(range(9))


def test_each_record_is_a_frame_behind_the_dictionary():
    file = io.BytesIO()
    archive = warc_file.ArchiveWriter(file, "2024-01-01T00:00:00Z")
    records = [warc_file.page_record(n, "http://example.com/", _html(n).encode(), None, "2024-01-01T00:00:00Z")
               for n in range(100)]
    for record in records:
        archive.write(record)
    archive.finish()
    data = file.getvalue()
    assert int.from_bytes(data[:4], "little") == warc_file.DICTIONARY_FRAME
    end = 8 + int.from_bytes(data[4:8], "little")
    dictionary = zstandard.ZstdCompressionDict(data[8:end])
    plain = []
    while end < len(data):
        reader = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj()
        plain.append(reader.decompress(data[end:]))
        end = len(data) - len(reader.unused_data)
    assert plain[1:] == records and plain[0].startswith(b"WARC/1.1\r\nWARC-Type: warcinfo")


def test_damaged_payloads_are_an_error():
    record = warc_file.page_record(1, "", b"some text", None, "2024-01-01T00:00:00Z").replace(b"some", b"same")
    for damaged in (record, record[:-9]):
        with pytest.raises(ValueError):
            list(warc_file.read_pages(io.BytesIO(zstandard.compress(damaged))))


@pytest.mark.parametrize("width,scale,count", [(4, 30, 64), (4, 1, 64), (1, 5, 7), (8, 1 << 25, 64), (2, 9, 1)])
def test_masks_find_the_nearest_entry(width, scale, count):
    rng = np.random.default_rng(width)
    entries = np.floor(rng.normal(size=(count, width)) * scale).astype(np.int64)
    entries[-1] = entries[0]
    points = np.vstack([np.floor(rng.normal(size=(500, width)) * 3 * scale).astype(np.int64), entries])
    apart = ((points[:, None] - entries) ** 2).sum(-1)
    index, distance = EntrySearch(entries).nearest(points)
    assert (index == apart.argmin(1)).all() and (distance == apart.min(1)).all()


def _codes(rows, parts, entries):
    """Codes as ``code_vectors`` gives them, from all distances."""
    kept = sorted((r for r in rows if r[1] and None not in r[1] and np.isfinite(r[1]).all() and len(r[1]) == 8),
                  key=lambda r: r[:2])
    values = np.floor(np.array([r[1] for r in kept]) * 256).astype(np.int64).reshape(len(kept), parts, -1)
    books = values[:entries].transpose(1, 0, 2).copy()

    def apart():
        return ((values[:, :, None] - books) ** 2).sum(-1)

    for _ in range(2):
        nearest = apart().argmin(2)
        for part, entry in np.ndindex(books.shape[:2]):
            members = values[nearest[:, part] == entry, part]
            if len(members):
                books[part, entry] = members.sum(0) // len(members)
    errors, labels = apart().min(2).sum(1).tolist(), defaultdict(int)
    for row, error in zip(kept, errors):
        labels[row[2]] += error
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return sorted((row[0], "".join(f"{x:02x}" for x in code), error, labels[row[2]], digest)
                  for row, code, error in zip(kept, apart().argmin(2), errors))


def test_vector_codes_equal_all_distances(spark):
    rng = np.random.default_rng(4)
    vectors = np.vstack([rng.normal(size=(150, 8)), np.repeat(rng.normal(size=(1, 8)), 80, 0), np.zeros((3, 8))])
    rows = [(n, x.tolist(), None if n % 7 == 0 else n % 3, "x") for n, x in enumerate(vectors.astype(np.float32))]
    rows += rows[:4] + [(900, None, 1, "x"), (901, [None] * 8, 1, "x"), (902, [float("nan")] * 8, 1, "x"),
                        (903, [float("-inf")] * 8, 1, "x"), (904, [1.0] * 4, 1, "x"), (905, [], 1, "x"),
                        (906, [1.0] * 7, 1, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, code string")
    found = vector_codes.code_vectors(table, parts=4, entries=16)
    assert sorted(map(tuple, found.collect())) == _codes(rows, 4, 16)
    assert vector_codes.code_vectors(table.limit(0), parts=4).count() == 0


def test_decoded_vectors_are_close(spark):
    table = spark.createDataFrame([(n, [n / 4, -n / 8]) for n in range(60)], "vec_id long, embedding array<float>")
    books = vector_codes.train_codebooks(table, parts=2)
    found = table.select("embedding", books.encode(F.col("embedding")).alias("found"))
    assert all(row[0] == row[1] for row in found.select("embedding", books.decode(F.col("found.code"))).collect())


def test_tree_compares_rows_like_full_tables():
    rng = np.random.default_rng(6)
    for heights, width, share in (((20, 20), 300, 0.2), ((3, 9), 64, 0.02), ((1, 2), 1, 1.0), ((4, 4), 0, 0.0)):
        trees, tables = [], []
        for height in heights:
            rows, columns = np.nonzero(rng.random((height, width)) < share)
            values, usual = rng.integers(1, 10 ** 9, len(rows)), rng.integers(1, 1000, height)
            tables.append(np.repeat(usual[:, None], width, 1))
            tables[-1][rows, columns] = values
            trees.append(CountTree(rows, columns, values, usual, width, max(*heights, width)))
        assert (row_distances(*trees) == np.abs(tables[0][:, None] - tables[1]).sum(-1)).all()


def _divergence(rows, least, most):
    """The audit as ``source_divergence`` gives it, from full counts."""
    groups, langs, documents = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lower = (text or "").translate({code: code + 32 for code in range(65, 91)})
        terms, lang = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower), lang or ""
        groups[lang, source or ""].update(terms)
        langs[lang].update(terms)
        documents[lang].update(set(terms))
    kept = {lang: [term for term, n in documents[lang].items() if n >= least] for lang in langs}

    def shares(counts, terms):
        total = sum(counts[term] for term in terms) + 5 * len(terms)
        return {term: 1 + 10 ** 9 * (counts[term] + 5) // total for term in terms}

    own, found = {group: shares(counts, kept[group[0]]) for group, counts in groups.items()}, []
    for (lang, source), mine in own.items():
        whole = shares(langs[lang], kept[lang])
        parts = {"pair": [(-sum(abs(mine[t] - theirs[t]) for t in mine), other.encode()) for (same, other), theirs
                          in own.items() if same == lang and other != source],
                 "term": [(whole[t] - mine[t], t.encode()) for t in mine
                          if groups[lang, source][t] and mine[t] > whole[t]]}
        for part, items in parts.items():
            for rank, (value, item) in enumerate(sorted(items), 1):
                if part == "pair" or rank <= most:
                    found.append((lang, source, part, item.decode(), -value, rank))
    return sorted(found)


@pytest.mark.parametrize("sources,terms,counted", [(256, 8192, 500_000), (2, 5, 20)], ids=["whole", "split"])
def test_source_audit_equals_full_counts(spark, monkeypatch, sources, terms, counted):
    monkeypatch.setattr(source_divergence, "SOURCES_TOGETHER", sources)
    monkeypatch.setattr(source_divergence, "TERMS_TOGETHER", terms)
    monkeypatch.setattr(source_divergence, "MOST_COUNTED", counted)
    rnd = random.Random(9)
    words = ["Água", "água", "ÁGUA", "mar", "MAR", "sol", "日本", "a-b", "x1y", "don't", "[", "", "é"] + [
        "w" + chr(97 + n) for n in range(20)]
    rows = [(" ".join(rnd.choices(words, k=rnd.randint(0, 30))), rnd.choice(["pt", "en"]), rnd.choice("abcde"))
            for _ in range(120)]
    rows += rows[:5] + [(None, "pt", "f"), ("", None, None), ("mar", None, "a"), ("mar " * 50_000, "en", "a"),
                        ("sol", "xx", "a"), ("sol", "xx", "b")]
    table = spark.createDataFrame([(*row, 1, 2) for row in rows], "text string, lang string, source string, row int, term int")
    found = source_divergence.source_divergence(table, least_documents=4, most_terms=6)
    assert sorted(map(tuple, found.collect())) == _divergence(rows, 4, 6)
    assert source_divergence.source_divergence(table.limit(0)).count() == 0
