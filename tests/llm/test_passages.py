"""Removal of repeated passages against a plain search, on texts made up for the tests."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from ballotlens.llm import passages
from ballotlens.llm.passages import remove_repeated_passages, window_hashes
from ballotlens.llm.queries import documents_without_repeats


def plain(rows: list[tuple[int | None, str | None]], length: int) -> list[tuple]:
    """Every window compared with every other by its words."""
    split = [(key, (text or "").encode().split()) for key, text in rows]
    first: dict[tuple, int] = {}
    for key, words in split:
        for k in range(len(words) - length + 1 if key is not None else 0):
            window = tuple(words[k : k + length])
            first[window] = min(first.get(window, key), key)
    result = []
    for key, words in split:
        gone = {
            k + j for k in range(len(words) - length + 1 if key is not None else 0)
            if first[tuple(words[k : k + length])] < key for j in range(length)
        }
        kept = b" ".join(word for k, word in enumerate(words) if k not in gone).decode()
        result.append((key, len(words), len(gone), kept))
    return sorted(result, key=repr)


def made_up(seed: int) -> list[tuple[int | None, str | None]]:
    draw, rows = random.Random(seed), []
    for k in range(300):
        text = "".join(draw.choice(["a ", "b\n", "ab\t ", "É ", " x ", "a\x0b", "漢 "]) for _ in range(draw.randrange(50)))
        if rows and draw.random() < 0.3:
            text += " " + (draw.choice(rows)[1] or "") + "\r\n" + text
        rows.append((draw.choice([None, 3, *[7 * k - 50] * 20]), None if draw.random() < 0.05 else text))
    return rows


@pytest.mark.parametrize("length", [1, 3, 13])
@pytest.mark.parametrize("bucket_bytes", [1_000, 8_000_000])
def test_removed_words_equal_plain_search(spark, monkeypatch, length, bucket_bytes):
    monkeypatch.setattr(passages, "BUCKET_BYTES", bucket_bytes)
    monkeypatch.setattr(passages, "PIECE_BYTES", bucket_bytes // 2)
    rows = made_up(length)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"home": F.lit("x"), "marks": F.lit(1)})
    found = remove_repeated_passages(docs.repartition(5), length).collect()
    assert sorted((tuple(row)[:4] for row in found), key=repr) == plain(rows, length)
    for row in found:
        ends = [x for part in row.removed for x in (part.start, part.end)]
        assert ends == sorted(set(ends)) and sum(ends[1::2]) - sum(ends[::2]) == row.n_removed


def test_windows_have_equal_hashes_only_if_their_words_are_equal():
    draw = random.Random(2)
    words = [draw.choice([b"a", b"b", b"ab"]) for _ in range(20_000)]
    hashes = window_hashes(words, 9).tolist()
    windows = [tuple(words[k : k + 9]) for k in range(len(hashes))]
    assert len(set(hashes)) == len(set(windows)) == len(set(zip(hashes, windows)))


def test_query_digests_what_is_left(spark, tmp_path):
    long = " ".join(f"w{k}" for k in range(200_000))
    rows = [(5, f"new start {long}"), (2, long), (9, None), (11, "")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {tuple(row) for row in documents_without_repeats(spark, str(tmp_path)).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found == {(5, 200_002, 200_000, digest("new start")), (2, 200_000, 0, digest(long)), (9, 0, 0, digest("")), (11, 0, 0, digest(""))}


def test_no_documents(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
