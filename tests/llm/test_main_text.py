"""Main texts of pages without an article element; all pages are made up for the tests."""

import time

import pytest

from wayfare.llm.html import main_text

PAGE = """<html><head><title>Site</title></head><body><div class="menu"><a href="/">Start</a> <a href="/b">More</a></div>
<div>{}</div><div class="footer"><p>Contact</p></div></body></html>"""
ENGLISH = "It is the text of the page and it has a lot to say about all that there is. " * 4


def text_of(*blocks):
    return main_text(PAGE.format("".join(blocks)))


@pytest.mark.parametrize("sentence", [
    "O tempo estava bom, então fomos passear pela cidade antiga e depois comemos peixe junto do rio. ",
    "Погода была хорошая, поэтому мы гуляли по старому городу, а потом ели рыбу у реки. ",
    "天気が良かったので、古い町を散歩して、それから川のそばで魚を食べました。"])
def test_languages_without_known_stop_words(sentence):
    text = (sentence * 4).strip()
    assert text_of(f"<p>{text}</p><p>{text}</p>") == f"{text}\n\n{text}"


def test_code_and_tables_between_paragraphs_stay():
    code = "for item in rows: print(item.name, item.value) " * 6
    got = text_of(f"<p>{ENGLISH}</p><pre>{code}</pre>", "<table><tr><td>12</td><td>13</td></tr></table>", f"<p>{ENGLISH}</p>")
    assert got.split("\n\n") == [ENGLISH.strip(), code.strip(), "12", "13", ENGLISH.strip()]


def test_adverts_in_paragraphs_and_spans_go():
    got = text_of(f"<p>{ENGLISH}<span class='ad'>Buy <span>now</span> here</span> End.<p class='advert'>{ENGLISH}<p>{ENGLISH}</p>")
    assert got == f"{ENGLISH}End.\n\n{ENGLISH.strip()}"
    article = f"<article><p>{ENGLISH}</p><p class='advert'>Buy now</p><p>Last <b class='sponsored'>offer</b>words</p></article>"
    assert text_of(article) == f"{ENGLISH.strip()}\n\nLast words"


def test_badly_nested_tags_take_no_longer_than_others():
    start = time.perf_counter()
    main_text("<div>" * 100_000 + "text" + "</section>" * 100_000 + "<b><i>" * 50_000 + "</b></i>" * 50_000)
    assert time.perf_counter() - start < 10
