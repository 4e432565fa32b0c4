"""Nulls, empty and very long texts, ties, repeated rows, empty tables and clashing columns.

All texts here are made up for the tests.
"""

import glob
import gzip
import os
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wayfare.llm import html, language, token_files, urls, warc
from wayfare.llm.components import connected_components
from wayfare.llm.decontaminate import contaminated_documents
from wayfare.llm.line_quality import judge_by_line_frequency, without_lines
from wayfare.llm.line_templates import remove_recurring_lines
from wayfare.llm.minhash import near_duplicates
from wayfare.llm.mixture import plan_mixture, take_mixture

CLASHING = ["doc", "words", "lines", "hashes", "windows", "text_hash", "count", "of", "a", "b", "key", "size", "file"]
ITEM = " ".join(f"rare{i}" for i in range(15))
SENTENCE = " ".join(f"word{i}" for i in range(40))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(1, SENTENCE, "en", "a"), (2, SENTENCE + " more", "en", None), (3, None, None, "a"), (4, "", "en", "a"),
            (5, " \n\t ", "en", "b"), (6, "one", "en", "b"), (7, ITEM, None, "b"), (8, "long word " * 60_000, "en", "b"),
            (9, "123 !", "en", "a"), (10, SENTENCE, "en", "a"), (10, SENTENCE, "en", "a")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return df.withColumns({name: F.lit("x") for name in CLASHING})


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame([(1, ITEM), (1, ITEM), (2, None), (3, "..."), (None, "one")],
                                 "item_id long, text string")


def by_id(df):
    return {row[0]: row for row in df.collect()}


def test_line_quality(docs):
    found = judge_by_line_frequency(docs)
    assert found.count() == 11
    rows = by_id(found)
    assert rows[1].kept and rows[10].kept and not any(rows[i].kept for i in (3, 4, 5, 6, 8, 9))
    assert rows[3].n_words == 0 and rows[8].n_repeat_words == 120_000
    assert judge_by_line_frequency(docs.limit(0)).count() == 0


def test_documents_of_boilerplate_lines_are_depleted(spark):
    text = lambda i: "home menu and search page\nsign in to read all more\nread our terms of use here\nall rights are kept by us"
    rows = [(i, f"{text(i)}\npage {i}", "a") for i in range(30)] + [(99, f"{text(99)}\n{SENTENCE}", "a")]
    found = by_id(judge_by_line_frequency(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    assert found[99].kept and not any(found[i].kept or found[i].base_failed for i in range(30))


@pytest.mark.parametrize("copies", [1, 2])
def test_long_notices_are_boilerplate_and_edited_copies_are_not(spark, copies):
    notice = "read this notice: " + " ".join(f"term{i}" for i in range(40))
    own = lambda i, n: " ".join(f"own{i}x{k}" for k in range(n))
    article = [[f"line{k}word{w}" for w in range(30)] for k in range(12)]

    def edited(i):
        lines = [list(line) for line in article]
        lines[i % 12][i % 30] = f"edit{i}"
        return "\n".join(" ".join(line) for line in lines)

    rows = [(i, f"{own(i, 5)}\n{notice}\n{own(-i, 6)}", "a") for i in range(1, 61)]
    rows += [(100 + i, f"{own(i, 30)}\n{notice}\n{own(-i, 30)}", "a") for i in range(1, 61)]
    rows += [(200 + i, edited(i), "a") for i in range(300)]
    rows = [(i + 1000 * copy, *row) for copy in range(copies) for i, *row in rows]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = judge_by_line_frequency(df)
    assert {r.doc_id % 1000 for r in found.where("not kept").collect()} == set(range(1, 61))
    left = df.join(found, "doc_id").where("doc_id = 107").select(without_lines(F.col("text"), F.col("frequent_lines"))).first()[0]
    assert left == f"{own(7, 30)}\n{own(-7, 30)}"


def test_contamination(docs, items):
    found = contaminated_documents(docs, items)
    assert found.count() == 11
    rows = by_id(found)
    assert {i for i, r in rows.items() if r.contaminated} == {6, 7}
    assert (rows[7].n_hit, rows[7].n_items, rows[6].n_items) == (15, 1, 0)
    assert contaminated_documents(docs.limit(0), items).count() == 0
    assert not any(r.contaminated for r in contaminated_documents(docs, items.limit(0)).collect())
    blocks = contaminated_documents(docs, items, rows_per_block=1)
    assert sorted(map(str, blocks.collect())) == sorted(map(str, found.collect()))


def test_near_duplicates(docs):
    found = near_duplicates(docs)
    rows = by_id(found)
    assert found.count() == 11 and {rows[i].component_id for i in (1, 2, 10)} == {1}
    assert all(rows[i].kept and rows[i].component_id == i for i in range(3, 10))
    assert near_duplicates(docs.limit(0)).count() == 0


def test_similar_pairs_among_many_texts_that_share_a_passage(spark):
    passage = [f"shared{i}" for i in range(300)]
    own = lambda pair, changed: [f"own{pair}x{i}" + ("changed" if i < changed else "") for i in range(100)]
    rows = [(row, " ".join(passage + own(pair, changed)))
            for pair in range(200) for row, changed in ((pair, 0), (399 - pair, 40))]
    found = by_id(near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")))
    assert all(found[i].component_id == found[399 - i].component_id == i for i in range(200))


def test_no_similar_pair_is_missed_where_strangers_are_nearly_alike(spark):
    passage = [f"shared{i}" for i in range(320)]
    own = lambda pair, changed: [f"own{pair}x{i}" + ("changed" if i < changed else "") for i in range(80)]
    rows = [(row, " ".join(passage + own(pair, changed)))
            for pair in range(1000) for row, changed in ((pair, 0), (1999 - pair, 50))]
    found = by_id(near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")))
    assert all(found[i].component_id == found[1999 - i].component_id == i for i in range(1000))


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 200).select((F.col("id") + 1).alias("a"), F.col("id").alias("b"))
    found = connected_components(links.unionAll(spark.createDataFrame([(500, 500), (None, 7)], "a long, b long")))
    assert {tuple(r) for r in found.collect()} == {(i, 1) for i in range(1, 201)}


def test_mixture(docs):
    found = plan_mixture(docs)
    assert found.count() == 11 and all(r.taken == r.copies * r.size <= 2 * r.size for r in found.collect())
    assert by_id(found)[3].size == 0 and plan_mixture(docs.limit(0)).count() == 0
    taken = take_mixture(docs)
    assert taken.columns == docs.columns and taken.count() == sum(r.copies for r in found.collect())


def test_recurring_lines(spark, docs):
    assert remove_recurring_lines(docs).count() == 11 and by_id(remove_recurring_lines(docs))[3].text is None
    assert remove_recurring_lines(docs.limit(0)).count() == 0
    lines = [(i, f"text {i} alone\nthis page was last changed on day {i} by user{i} of our team here") for i in range(12)]
    found = by_id(remove_recurring_lines(spark.createDataFrame(lines, "doc_id long, text string")))
    assert found[0].text == lines[0][1] and found[5].text == "text 5 alone" and found[5].n_dropped == 1


def test_a_passage_set_as_short_lines_recurs_as_a_whole(spark):
    line = lambda name, n: " ".join(f"{name}{chr(97 + i)}" for i in range(n))
    name = lambda i: "own" + chr(97 + i)
    rows = [(i, f"{line(name(i), 9)}\n{line('first', 26)}\n\n{line('second', 26)}\n{line('last' + name(i), 9)}") for i in range(2)]
    rows += [(i, f"{line('single', 26)}\n{line(name(i), 9)}") for i in (2, 3)]
    found = by_id(remove_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [found[i].n_dropped for i in range(4)] == [0, 2, 0, 0]
    assert found[1].text == f"{line('ownb', 9)}\n\n{line('lastownb', 9)}"


def test_a_field_may_repeat_its_values(spark):
    letters = "abcdefghijklmnopqrst"
    rows = [(i, f"{' '.join(letters[i % 20] * 3 + c for c in letters[i // 20:i // 20 + 9])}\n"
                f"This article was written by {letters[i % 20]}ane D{letters[i % 20]}e for the town paper") for i in range(60)]
    found = by_id(remove_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [found[i].n_dropped for i in range(60)] == [0] + [1] * 59 and "article" not in found[59].text


def test_edited_copies_of_a_long_line_follow_one_template(spark):
    words = [f"{a}{b}" for a in "abcdefgh" for b in "klmnopqr"]
    edited = lambda i: " ".join("new" + "xyz"[i] if n > 3 and i and n % 16 == 3 * i else w for n, w in enumerate(words))
    other = " ".join(words[:3] + words[:2:-1])
    rows = [(i, edited(i % 3)) for i in range(6)] + [(6, other)]
    found = by_id(remove_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [found[i].n_dropped for i in range(7)] == [0, 1, 1, 1, 1, 1, 0]


def test_language(docs):
    profiles = language.learn_profiles(docs)
    rows = by_id(language.identify_language(docs, profiles))
    assert {rows[i].lang_pred for i in (3, 4, 5, 9)} == {"und"} and rows[1].lang_pred == "en"
    assert {r.lang_pred for r in language.identify_language(docs, language.learn_profiles(docs.limit(0))).collect()} == {"und"}


def test_token_files(spark, docs, scratch_dir):
    path = f"{scratch_dir}/ids"
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(docs, path, tokenizer)
    found = token_files.token_file_digest(spark, path).orderBy("start").collect()
    assert len(found) == 11 and [r.doc_id for r in found] == [*range(1, 11), 10] and found[2].n_tokens == 1
    assert all(a.start + a.n_tokens == b.start for a, b in zip(found, found[1:]))
    assert token_files.read_token_files(spark, path, [3, 77]).collect()[0].ids == [0]
    token_files.write_token_files(docs.limit(0), path + "-none", tokenizer)
    assert token_files.token_file_digest(spark, path + "-none").count() == 0


def test_token_ids_of_odd_strings():
    of = token_files.CachedEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    parts = [" ", "  ", "\n", "\n\n", "\t", "\r\n", "\x00", "\x1c", "\x85", "\xa0", "\u2009", "\u3000", "\u200b", "a", "Be",
             "'s", "'ll", "'", "''", "-", ",", "...", "12", "\u00bd", "\u00dcber", "\u0434\u0430", "\u65e5", "\u2014", "\u201d", "\u00ab",
             "e\u0301", "\U0001f600", "<|endoftext|>", "<|", "_", "x1"]
    draw = random.Random(5)
    texts = ["".join(draw.choices(parts, k=draw.randrange(10))) for _ in range(20_000)]
    found = of.encode(pa.array(["cut off", *texts])[1:], 7).to_pylist()
    assert found == [of.tokenizer.encode(text, add_special_tokens=False).ids + [7] for text in texts]


def test_repeated_words_are_encoded_once(monkeypatch):
    """Also when more distinct words came before than are remembered."""
    monkeypatch.setattr(token_files, "PIECES_REMEMBERED", 0)
    of = token_files.CachedEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded, encode = [], of._piece
    monkeypatch.setattr(of, "_piece", lambda piece: encoded.append(piece) or encode(piece))
    of.encode(pa.array(["The harbour, the harbour.\nThe harbour-master; the harbour!"] * 50), 0)
    assert sorted(encoded) == sorted(["The", " harbour", ",", " the", ".", "\n", "-", "master", ";", "!"])


def test_pages(spark, scratch_dir):
    page = "<html><body><nav><a href='/'>Home</a></nav><div>" + f"<p>{'It is the text of the page. ' * 40}</p>" * 2 + \
        "</div><div class='comments'><p>It is the best of all the pages that I have read in my life.</p></div></body></html>"
    rows = [(1, "http://www.example.com/a", page), (2, "http://Example.com/b?x", page), (3, None, None), (4, "", ""),
            (5, "no address", "a < b &amp; c")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("file", F.lit("x"))
    texts = by_id(html.extract_main_text(pages))
    assert texts[1].text.count("\n\n") == 1 and "Home" not in texts[1].text and "best" not in texts[1].text
    assert texts[3].text == texts[4].text == "" and texts[5].text == "a < b & c"
    assert html.extract_main_text(pages.limit(0)).count() == 0

    words = spark.createDataFrame([("example",), (None,)], "word string")
    judged = by_id(urls.judge_urls(pages, [urls.Rule("block", "example.com", "/b")], words))
    assert judged[2].verdict == "block" and judged[2].host == "example.com" and judged[1].rule is None
    assert judged[3].host == judged[3].path == "" and urls.judge_urls(pages.limit(0), [], words.limit(0)).count() == 0

    directory = warc.write_index(warc.write_archives(pages, scratch_dir), scratch_dir, captures_per_block=2)
    records = by_id(warc.read_archives(spark, scratch_dir, directory))
    assert records[1].refers_to == 2 and records[2].payload == page.encode() and records[3].payload_bytes == 0
    files = glob.glob(f"{scratch_dir}/**/*.warc.gz", recursive=True)
    archived = b"".join(gzip.decompress(open(file, "rb").read()) for file in files).decode()
    assert len(re.findall(r"(?m)^WARC-Date: \d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\r$", archived)) == 5
    blocks = directory.orderBy("first_key", "last_key").collect()
    found = warc.look_up(scratch_dir, blocks, "http://www.example.com/a")
    assert [r[0] for r in found] == [1] and warc.look_up(scratch_dir, blocks, "http://none.example.com/") == []
    nothing = f"{scratch_dir}/none"
    empty = warc.write_index(warc.write_archives(pages.limit(0), nothing), nothing)
    assert warc.read_archives(spark, nothing, empty).count() == 0


def test_every_address_teaches_its_words(spark):
    names = [a + b * 3 for a in "gb" for b in "cdfhjklmnpqrstvwxz"]
    words = spark.createDataFrame([(name,) for name in names], "word string")
    known = words.crossJoin(spark.range(10_000)).select(F.concat(
        F.when(F.col("word").startswith("g"), "http://one.com/").otherwise("http://two.net/"), "word").alias("url"))
    asked = words.select(F.concat(F.lit("http://three.org/"), "word").alias("url"))
    pages = known.unionAll(asked).withColumn("page_id", F.monotonically_increasing_id())
    judged = urls.judge_urls(pages, [urls.Rule("allow", "com", "/"), urls.Rule("block", "net", "/")], words)
    found = {r.path[1:]: r.verdict for r in judged.where("rule is null").collect()}
    assert found == {name: "allow" if name[0] == "g" else "block" for name in names}


def test_words_are_split_by_their_frequency():
    model = urls.WordModel({"cheap": 50, "pills": 40, "che": 1, "ap": 1})
    assert model.split("cheappills") == ("cheap", "pills")


@pytest.mark.parametrize("page", [
    "<div class='content has-sidebar'>{}<div class='sidebar'><p>Read more of it</p></div></div>",
    "<div class='has-sidebar'><article class='post category-social'>{}</article></div>",
    "<main id='search-results'>{}<div class='comments'><article class='comment'><p>I like it</p></article></div></main>",
])
def test_furniture_words_on_wrappers_and_articles_keep_the_text(page):
    text = ["The title of the page", "It is the text of the page. " * 20, "And this is the end of it."]
    found = html.main_text("<html><body>" + page.format("".join(f"<p>{t}</p>" for t in text)) + "</body></html>")
    assert found == "\n\n".join(t.strip() for t in text)
