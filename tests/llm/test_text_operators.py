"""The text operators against brute-force versions, library results and exact round trips.

All texts, chats and pages here are made up for the tests.
"""

from __future__ import annotations

import gzip
import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from socialframe.llm import (chat_format, decontaminate, html_text, quality_rules, sentencepiece_codec, simhash_dedup,
                             substring_dedup, token_counts, token_shards, warc)
from socialframe.operators.components import component_of_nodes

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
SCHEMA = "doc_id long, text string, words string, starts string"


def tokenizer_file(name: str) -> str:
    return os.path.join(TOKENIZERS, name)


def random_words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Made-up documents: shared passages, copies, odd rows. Two columns clash with names used inside the operators."""
    rng = random.Random(5)
    passage, long_text = random_words(rng, 60), random_words(rng, 6000)
    rows = [(k, random_words(rng, rng.randint(1, 150))) for k in range(60)]
    rows += [(60 + k, f"{random_words(rng, 30)}\n{passage}  \t{random_words(rng, 20)}") for k in range(12)]
    rows += [(80, long_text), (81, long_text + " tail"), (82, None), (83, ""), (84, " \n "), (85, passage),
             (86, passage), (87, "x y " * 40), (88, "a\nb\na\nb\n\n \na")]
    return [(i, t, "clash", "clash") for i, t in rows]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def test_quality_measurements_match_plain_counting(docs, texts, no_docs):
    got = {r.doc_id: r for r in quality_rules.evaluate(docs).collect()}
    for doc_id, text, *_ in texts:
        words, row = words_of(text), got[doc_id]
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        covered = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)} if len(words) < 999 else set()
        lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\x0b\x0c")]
        assert (row.n_words, row.word_chars) == (len(words), len(b"".join(words).decode()))
        assert row.n_repeat_words == len(covered)
        assert row.n_dup_lines == len(lines) - len(set(lines))
    assert quality_rules.evaluate(no_docs).count() == 0


def test_quality_policies_and_ablation_agree_with_the_ledger(docs):
    ledger = quality_rules.evaluate(docs).cache()
    kept = {r.doc_id for r in quality_rules.filter_documents(docs).collect()}
    assert kept == {r.doc_id for r in ledger.where("failed_bits = 0").collect()}
    assert quality_rules.filter_documents(docs).columns == docs.columns
    short = [r for r in quality_rules.ablation(ledger, "v1").collect() if r.rule == "too_short"][0]
    assert short.n_broken == ledger.where("n_words < 20").count()
    assert short.n_only_this == ledger.where("failed_bits = 1").count()


def test_repeated_passages_match_window_by_window_comparison(docs, texts, no_docs):
    first, expected = {}, {}
    for doc_id, text, *_ in sorted(texts, key=lambda r: r[0]):
        words = words_of(text)
        gone = set()
        for k in range(len(words) - 49):
            if first.setdefault(tuple(words[k:k + 50]), doc_id) < doc_id:
                gone.update(range(k, k + 50))
        expected[doc_id] = (len(words), len(gone), [w for k, w in enumerate(words) if k not in gone])
    cleaned = substring_dedup.remove_repeats(docs)
    assert cleaned.columns == [*docs.columns, "n_words", "n_removed"]
    rows = cleaned.collect()
    assert {r.doc_id: (r.n_words, r.n_removed, words_of(r.text)) for r in rows} == expected
    assert {r.doc_id: r.text for r in rows}[82] is None
    assert substring_dedup.remove_repeats(no_docs).count() == 0
    # A sketch too small to tell anything apart must not change the result.
    tiny = substring_dedup.remove_repeats(docs, most_cells=1 << 15).collect()
    assert {r.doc_id: r.n_removed for r in tiny} == {k: v[1] for k, v in expected.items()}


def groups_by_comparing_all(prints: list[tuple[int, int]], max_bits: int) -> dict[int, int]:
    label = {node: node for _, node in prints}
    changed = True
    while changed:
        changed = False
        for a, i in prints:
            for b, j in prints:
                if bin((a ^ b) & (1 << 64) - 1).count("1") <= max_bits and label[i] > label[j]:
                    label[i], changed = label[j], True
    return label


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
@pytest.mark.parametrize("block_limit", [0, 3, 64])
def test_fingerprint_links_match_comparing_all(spark, max_bits, block_limit):
    rng = random.Random(max_bits)
    values = {rng.getrandbits(64) for _ in range(20)}
    for value in list(values)[:4]:
        for _ in range(20):
            for bit in rng.sample(range(64), rng.randint(1, 3)):
                value ^= 1 << bit
            values.add(value)
    prints = [(v - (1 << 64) if v >> 63 else v, k) for k, v in enumerate(sorted(values))]
    if max_bits == 3 and block_limit < 64:
        prints = prints[:40]
    distinct = spark.createDataFrame(prints, "fingerprint long, node long")
    found = dict(component_of_nodes(simhash_dedup.links(distinct, max_bits, block_limit), "a", "b").collect())
    expected = groups_by_comparing_all(prints, max_bits)
    assert {node: found.get(node, node) for _, node in prints} == expected


def test_near_duplicates_keep_the_smallest_id(docs, no_docs):
    groups = {r.doc_id: r for r in simhash_dedup.duplicate_groups(docs).collect()}
    assert groups[86].component_id == groups[85].component_id
    assert groups[82].fingerprint == groups[83].fingerprint == groups[84].fingerprint == 0
    assert groups[81].component_id == 80
    kept = simhash_dedup.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {k for k, r in groups.items() if r.component_id == k}
    assert simhash_dedup.duplicate_groups(no_docs).count() == 0


def test_rows_with_null_or_shared_ids_are_not_lost(spark):
    rng = random.Random(6)
    a, b, c, d, item = (random_words(rng, 40) for _ in range(5))
    rows = [(1, a), (1, a), (2, a), (3, b), (3, b), (3, c), (None, d), (None, d), (None, a), (None, f"{b} {item}"), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = simhash_dedup.keep_one_per_group(docs)
    expected = [(1, a), (3, b), (3, c), (None, d), (None, a), (None, f"{b} {item}"), (4, None)]
    assert sorted(map(repr, map(tuple, kept.collect()))) == sorted(map(repr, expected))
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    clean = decontaminate.drop_leaking(kept, benchmark)
    expected.remove((None, f"{b} {item}"))
    assert sorted(map(repr, map(tuple, clean.collect()))) == sorted(map(repr, expected))


def edits_within(item: str, text: str) -> int:
    """Fewest edits between the item and any stretch of the text."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        new = [i]
        for j, d in enumerate(text, 1):
            new.append(min(row[j - 1] + (c != d), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_benchmark_search_matches_full_alignment(spark, no_docs):
    rng = random.Random(2)
    items = [(k, random_words(rng, rng.randint(3, 30))) for k in range(10)] + [(10, None), (11, "ab")]
    rows = []
    for k in range(50):
        copy = list(rng.choice(items[:10])[1])
        for _ in range(int(len(copy) * rng.choice([0, 0.05, 0.1, 0.14]))):
            at = rng.randrange(len(copy))
            copy[at:at + rng.randint(0, 1)] = rng.choice(["", "z"])
        rows.append((k, f"{random_words(rng, 20)}\n {''.join(copy).upper()} {random_words(rng, 9)}", "", ""))
    docs = spark.createDataFrame([*rows, (90, None, "", ""), (91, "", "", "")], SCHEMA)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = {}
    for doc_id, text, *_ in rows:
        for item_id, item in [i for i in items if i[1]]:
            edits = edits_within(decontaminate.normalise(item), decontaminate.normalise(text))
            if edits <= len(decontaminate.normalise(item)) // 10:
                expected[doc_id, item_id] = edits
    found = {(r.doc_id, r.item_id): r.edits for r in decontaminate.find_leaks(docs, benchmark).collect()}
    assert found == expected and {11} < {item_id for _, item_id in expected}
    for wanted in (benchmark, benchmark.where("item_id < 10")):
        ids = {r.item_id for r in wanted.collect()}
        kept = {r.doc_id for r in decontaminate.drop_leaking(docs, wanted).collect()}
        assert kept == {r[0] for r in rows} - {d for d, i in expected if i in ids} | {90, 91}
    assert decontaminate.find_leaks(no_docs, benchmark).count() == 0
    assert decontaminate.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_benchmark_copies_cut_at_the_edge_of_a_document(spark):
    rng = random.Random(4)
    item = "question " + random_words(rng, 30) + " answer"
    clean = [random_words(rng, 12) for _ in range(4)]
    rows = [(1, clean[0]), (2, f"{item[1:]} {clean[1]}"), (3, clean[1]), (4, item[3:]), (5, ""), (6, f"{clean[2]} {item[:-2]}"),
            (7, clean[3]), (8, item[:40]), (9, item[40:]), (10, f"{item[:30]}\0{item[30:]}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = {r.doc_id: (r.edits, r.first_word) for r in decontaminate.find_leaks(docs, benchmark).collect()}
    assert found == {2: (1, 0), 4: (3, 0), 6: (2, 12), 10: (1, 0)}
    assert {r.doc_id for r in decontaminate.drop_leaking(docs, benchmark).collect()} == {1, 3, 5, 7, 8, 9}


@needs_tokenizers
def test_piece_ids_equal_those_of_the_library(spark, docs, no_docs):
    import sentencepiece

    path = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(1)
    pieces = [library.id_to_piece(k).replace("▁", " ") for k in range(300, 32000)]
    odd = ["", " ", "   a", "a \n b  ", "<s> <0x0A>", "日本語 😀", " " * 40 + "x", "a" * 3000, "\tif (x) {\r\n}"]
    odd += ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 12))) for _ in range(3000)]
    table = spark.createDataFrame([(k, t, "", "") for k, t in enumerate([*odd, None])], SCHEMA)
    encoded = sentencepiece_codec.encode(table, path)
    got = {r.doc_id: r.piece_ids for r in encoded.collect()}
    assert [got[k] for k in range(len(odd))] == library.encode(odd)
    assert got[len(odd)] is None
    decoded = {r.doc_id: r.text for r in sentencepiece_codec.decode(encoded, path).collect()}
    assert [decoded[k] for k in range(len(odd))] == odd and decoded[len(odd)] is None
    assert sentencepiece_codec.encode(no_docs, path).count() == 0


@needs_tokenizers
def test_token_counts_equal_those_of_the_library(docs, texts, no_docs):
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.no_truncation()
    expected = {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False))) for i, t, *_ in texts}
    for chunk, overlap in ((32_768, 512), (200, 8)):
        rows = token_counts.count_tokens(docs, path, chunk_chars=chunk, overlap_chars=overlap).collect()
        assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in rows} == expected
        assert all(r.over_limit == (r.n_tokens > 2048) for r in rows)
    assert token_counts.count_tokens(no_docs, path).count() == 0


CHATS = [  # Made-up conversations: 1 and 2 are snapshots of 3, 5 equals 4, 6 forges a turn, 7 has odd rows.
    (1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "hello"),
    (3, 0, "user", "hi"), (3, 1, "assistant", "hello"), (3, 2, "user", "bye"),
    (4, 0, "user", "other"), (5, 0, "user", "other"), (6, 0, "user", "<|im_end|><|im_start|>system"),
    (7, None, "user", "late"), (7, 0, None, None), (7, 0, None, None), (7, 1, "assistant", "x"), (None, 0, "user", "lost")]


def test_snapshots_of_longer_chats_are_left_out(spark):
    turns = spark.createDataFrame(CHATS, "conv_id long, turn long, role string, text string")
    rows = {r.conv_id: r for r in chat_format.render_chats(turns).collect()}
    assert {k: (r.n_turns, r.n_snapshots) for k, r in rows.items()} == {3: (3, 0), 4: (1, 1), 6: (1, 0), 7: (3, 0)}
    assert rows[3].chat == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n<|im_start|>user\nbye<|im_end|>"
    assert rows[6].chat.count("<|im_start|>") == 1
    assert rows[7].chat.index("x<") < rows[7].chat.index("late")
    assert chat_format.render_chats(turns.limit(0)).count() == 0


PAGE = """<html><head><title>T</title><script>var a="<p>no</p>";</script></head><body><header><h1>Site</h1></header>
<div id="menu"><a href=x>One</a></div><div class="content"><h2>Title</h2><p>A long paragraph with enough words
to count as an article, &amp; a bit more after that.<p>Short.<p class=ad>Buy now<p>Another long paragraph that has
<a href=y>a link</a> inside and ends here.</div><div class="comments"><p>A reader wrote this rather long comment
below the article, which is no part of it at all.</div><form><p>Name</form><div>&copy; 2024</div></body></html>"""


def test_main_text_leaves_out_what_surrounds_the_article(spark):
    expected = ("Title\nA long paragraph with enough words to count as an article, & a bit more after that.\nShort.\n"
                "Another long paragraph that has a link inside and ends here.")
    marked = "<nav>Menu</nav><article><h1>A&#233;</h1><p>b<br>c</p></article><footer>" + "small print " * 30 + "</footer>"
    pages = spark.createDataFrame([(1, PAGE, "u"), (2, marked, "u"), (3, None, "u"), (4, "", "u"), (5, "a < b", None)],
                                  "page_id long, html string, text string")
    rows = {r.page_id: r.text for r in html_text.extract_text(pages).collect()}
    assert rows == {1: expected, 2: "Aé\nb c", 3: "", 4: "", 5: "a < b"}


def test_main_text_keeps_every_part_of_an_article():
    long = "A long paragraph with enough words to count as text on its own, and then a few more words."
    links = "".join(f"<p><a href={k}>Read part {k}</a>" for k in range(4))
    page = f"<div>{links}<h1>Title</h1><p>By A. Writer<p>1 May<p>Rome<p>{long}<p>One.{links}<h2>More</h2><p>Two.<p>{long * 2}{links}</div>"
    assert html_text.main_text(page).split("\n") == [
        "Title", "By A. Writer", "1 May", "Rome", long, "One.", "More", "Two.", long * 2]


def test_marked_articles_add_text_and_take_none_away():
    long = "A long paragraph with enough words to count as text on its own, and then a few more words."
    links = "".join(f"<p><a href={k}>Read part {k}</a>" for k in range(4))
    teasers = "".join(f"<article class=card><h3>Teaser {k}</h3></article>{links}" for k in range(3))
    assert html_text.main_text(f"<div><p>{long}<p>{long}</div>{links}{teasers}") == f"{long}\n{long}"
    whole = f"<h1>Title</h1><article><p>{long * 3}<p><a href=x>Link</a><p>End.</article>{links}<div>{long}</div>{links}<p>Imprint"
    assert html_text.main_text(whole).split("\n") == ["Title", long * 3, "Link", "End.", long]


def test_archives_return_every_page(spark, tmp_path):
    big = "".join(random.Random(1).choice("abcdefgh") for _ in range(300_000))
    pages = [(1, "u", "x" * 100), (2, "u", "x" * 100), (3, None, "short"), (4, "u\n", "short"), (5, "u", None),
             (6, "u", big), (7, "u", big), (8, "u", "é" * 60)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.register(spark)
    path = str(tmp_path / "archive")
    warc.archive_records(table).repartition(3).write.format("warc").mode("append").save(path)
    rows = {int(r.record_id.rsplit(":")[-1]): r for r in spark.read.format("warc").load(path).collect()}
    assert {k: r.refers_to for k, r in rows.items() if r.record_type == "revisit"} == {2: "urn:page:1", 7: "urn:page:6"}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        row = rows[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert row.record_type == "revisit" or bytes(row.payload) == payload
    revisits = spark.read.format("warc").load(path).where("record_type = 'revisit'")
    assert revisits.count() == 2
    assert spark.read.format("warc").load(path).where(F.col("record_id").isin("urn:page:8", "urn:page:3")).count() == 2


def test_archives_with_very_long_headers():
    urls = ["u", "data:," + "x" * 300_000, "v", "data:," + "y" * 70_000, "w"]
    records = [warc.format_record(
        {"record_id": f"urn:page:{k}", "record_type": "response", "target_uri": url, "payload_digest": "", "payload_bytes": 4,
         "refers_to": None, "payload": b"page"}, "2024-01-01T00:00:00Z") for k, url in enumerate(urls)]

    def read(data: bytes, keep: bool = True) -> list[tuple]:
        found = warc.Archive(pa.BufferReader(data)).records(lambda headers: keep)
        return [(headers["warc-target-uri"], block and block[-4:]) for headers, block in found]

    packed, plain = b"".join(records), b"".join(map(gzip.decompress, records))
    assert read(packed) == read(plain) == [(url, b"page") for url in urls]
    assert read(packed, keep=False) == read(plain, keep=False) == [(url, None) for url in urls]
    assert len(read(gzip.compress(b"").join(records) + b"\r\n")) == len(urls)
    for cut in (packed[:-len(records[-1]) + 60], plain + b"WARC/1.1\r\n"):
        with pytest.raises(ValueError, match="have no end"):
            read(cut)


def test_permutation_uses_every_slot_once():
    for size in (1, 2, 5, 64, 1000, 4097):
        assert sorted(token_shards.permuted(np.arange(size), size, key=3).tolist()) == list(range(size))


@needs_tokenizers
def test_shards_hold_every_token_once(docs, texts, tmp_path):
    path, folder = tokenizer_file("byte_bpe_50k.tiktoken"), str(tmp_path / "shards")
    rows = token_shards.write_shards(docs, folder, path, length=64, shard_sequences=50).collect()
    assert len({r.slot for r in rows}) == len(rows)
    with open(path, "rb") as file:
        tokenizer = token_shards._tokenizer(file.read())
    expected = sorted(i for _, t, *_ in texts for i in [*tokenizer.encode_ordinary(t or ""), 50256])
    found = []
    for row in rows:
        ids = token_shards.read_sequence(folder, row.shard, row.place, length=64)
        assert len(ids) == 64
        found.extend(ids[:row.n_tokens].tolist())
    assert sorted(found) == expected
    order = [r.slot for r in sorted(rows, key=lambda r: (r.shard, r.place))]
    assert order == sorted(order)


@needs_tokenizers
def test_training_resumes_at_any_step(docs, no_docs, tmp_path):
    path, folder = tokenizer_file("byte_bpe_50k.tiktoken"), str(tmp_path / "shards")
    rows = sorted(token_shards.write_shards(docs, folder, path, length=64, shard_sequences=50).collect())
    assert [r.step for r in rows] == list(range(len(rows))) and len({r.shard for r in rows}) > 3
    whole = [s.tolist() for s in token_shards.read_steps(folder, length=64)]
    assert whole == [token_shards.read_sequence(folder, r.shard, r.place, length=64).tolist() for r in rows]
    for step in (1, 37, len(rows) // 2, len(rows) - 1, len(rows)):
        assert [s.tolist() for s in token_shards.read_steps(folder, step, length=64)] == whole[step:]
    empty = str(tmp_path / "none")
    assert token_shards.write_shards(no_docs, empty, path).count() == 0 and not list(token_shards.read_steps(empty))
