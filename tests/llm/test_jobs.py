"""The corpus jobs against plain-Python versions, on tables with nulls and repeated rows."""

import os
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha1
from operator import eq

import pytest
from tokenizers import Tokenizer

from tests.llm import brute
from wayfare.llm import jobs
from wayfare.sources.tables import read_table


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(data_root, request):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def documents(spark, folder):
    return read_table(spark, folder, "documents").collect()


@pytest.fixture(scope="module")
def pages(spark, folder):
    return read_table(spark, folder, "pages").collect()


def test_languages_of_held_out_documents(spark, folder, documents):
    found = {r.doc_id: r for r in jobs.document_languages(spark, folder).collect()}
    assert len(found) == len(documents)
    right = []
    for d in documents:
        r = found[d.doc_id]
        assert r.held_out == (zlib.crc32(str(d.doc_id).encode()) % 3 == 1) and 0 <= r.score <= 1
        if not any(c.isalpha() for c in d.text or ""):
            assert (r.lang_pred, r.score) == ("und", 0.0)
        elif r.held_out and d.lang:
            right.append(r.lang_pred == d.lang)
    assert sum(right) >= 0.97 * len(right)


def test_url_verdicts_follow_the_longest_rule(spark, folder, pages):
    rules = [(r.host, r.path, r.verdict) for r in jobs.URL_RULES]
    found = {r.page_id: r for r in jobs.page_url_verdicts(spark, folder).collect()}
    assert len(found) == len(pages)
    for p in pages:
        r = found[p.page_id]
        m = re.search(r"(?s)://([^/?#]*)([^?#]*)", p.url or "")
        host, path = (m[1].translate(brute.ASCII_LOWER), m[2]) if m else ("", "")
        fits = [x for x in rules if ("." + host).endswith("." + x[0]) and path.startswith(x[1])]
        best = max(fits, key=lambda x: len(x[0] + x[1]), default=None)
        assert (r.host, r.path, r.rule) == (host, path, best and best[0] + best[1])
        assert r.verdict == best[2] if best else r.verdict in ("allow", "block")


def test_main_texts_are_the_articles(spark, folder, pages):
    from html import unescape
    found = {r.page_id: r for r in jobs.page_main_texts(spark, folder).collect()}
    assert len(found) == len(pages)
    for p in pages:
        article = re.search(r"(?s)<article>(.*)</article>", p.html or "")
        blocks = re.split(r"</?(?:p|h1)>", article[1]) if article else []
        blocks = [" ".join(unescape(re.sub(r"<[^>]*>", " ", b)).split()) for b in blocks]
        assert found[p.page_id].text == "\n\n".join(b for b in blocks if b)
        assert found[p.page_id].n_chars == len(found[p.page_id].text) and found[p.page_id].url == p.url


def test_line_quality_measures(spark, folder, documents):
    found = {r.doc_id: r for r in jobs.document_line_quality(spark, folder).collect()}
    assert len(found) == len(documents)
    for d in documents:
        r = found[d.doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == \
            brute.text_measures(d.text)
        assert not (r.kept and r.base_failed)
    assert sum(r.kept for r in found.values()) >= 0.98 * sum(not r.base_failed for r in found.values())


def test_benchmark_contamination(spark, folder, documents):
    items = [(r.item_id, r.text) for r in read_table(spark, folder, "benchmark").collect()]
    want = brute.contamination([(d.doc_id, d.text) for d in documents], items)
    got = {r[0]: tuple(r[1:]) for r in jobs.benchmark_contamination(spark, folder).collect()}
    assert got == want and any(x[4] for x in got.values())


def test_mixture_comes_near_its_targets(spark, folder, documents):
    found = jobs.source_mixture(spark, folder).collect()
    size = {d.doc_id: len(brute.words(d.text)) for d in documents}
    source = {d.doc_id: d.source for d in documents}
    sizes, taken = Counter(), Counter()
    for d in documents:
        sizes[d.source] += size[d.doc_id]
    want = brute.targets(sizes)
    for r in found:
        taken[source[r.doc_id]] += r.taken
        assert r.size == size[r.doc_id] and r.taken in (0, r.size, 2 * r.size)
        assert r.source_size == sizes[source[r.doc_id]] and abs(r.target - want[source[r.doc_id]]) < 1e-6 * r.target
    longest = max(size.values())
    assert len(found) == len(documents) and all(abs(taken[s] - want[s]) <= longest / 2 + 1 for s in want)
    again = jobs.source_mixture(spark, folder).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_near_duplicates(spark, folder, documents):
    want = brute.near_duplicate_groups([(d.doc_id, d.text) for d in documents])
    got = {r[0]: tuple(r[1:]) for r in jobs.near_duplicate_documents(spark, folder).collect()}
    assert got == want and any(not x[2] for x in got.values())


def test_recurring_lines_leave_one_copy(spark, folder, documents):
    found = {r.doc_id: r for r in jobs.recurring_lines(spark, folder).collect()}
    texts = {d.doc_id: d.text for d in documents}
    holders, kept = defaultdict(set), defaultdict(set)
    for doc, text in texts.items():
        for lines, at in ((text, holders), (found[doc].text, kept)):
            for line in (lines or "").split("\n"):
                at[line].add(doc)
    assert set(found) == set(texts)
    long = [line for line, docs in holders.items() if len(docs) > 1 and len(line.split()) > 50]
    assert long and all(kept[line] <= {min(holders[line])} for line in long)
    for line in long:
        if not kept[line]:  # then an earlier document keeps an edited copy
            words = line.split()
            assert any(len(w := other.split()) == len(words) and min(at) < min(holders[line])
                       and sum(map(eq, w, words)) >= 0.5 * len(w) for other, at in kept.items() if at)
    alone = [line for line, docs in holders.items() if len(docs) == 1 and len(line.split()) > 10]
    assert sum(len(kept[line]) for line in alone) >= 0.9 * len(alone)


def test_token_archive(spark, folder, documents):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = {r.doc_id: tuple(r[1:]) for r in jobs.token_archive(spark, folder).collect()}
    start = 0
    for d in sorted(documents, key=lambda d: d.doc_id):
        ids = tokenizer.encode(d.text or "", add_special_tokens=False).ids + [0]
        assert found[d.doc_id] == (start, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids)))
        start += len(ids)
    assert len(found) == len(documents)


def test_page_archive(spark, folder, pages):
    payload = {p.page_id: (p.html or "").encode() for p in pages}
    largest = {}
    for page in sorted(payload):
        largest[payload[page]] = page
    want = {}
    for page, data in payload.items():
        refers = largest[data] if len(data) >= 1000 and largest[data] != page else None
        want[page] = (len(data), sha1(data).hexdigest(), "revisit" if refers is not None else "response", refers)
    got = {r[0]: tuple(r[1:]) for r in jobs.page_archive(spark, folder).collect()}
    assert got == want
