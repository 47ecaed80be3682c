"""Names of elements, and broken pages; all pages are made up."""

import time

import pytest

from wattline.llm.main_text import main_text

LINES = [f"Line {i} ".ljust(150, "x") for i in range(4)]


def page(part):
    return "<body><article><h1>Title</h1>" + "".join(f"<p>{line}</p>" for line in LINES) + part + "</article></body>"


@pytest.mark.parametrize(
    "part",
    ["<div class='share-price'><p>{}</p></div>", "<p class='social'>{}</p>", "<section id=related-work><p>{}</p></section>", "<h2 class=notice>{}</h2>", "<div class='no-comments'><p>{}</p></div>"],
)
def test_names_of_a_subject_keep_the_text(part):
    assert main_text(page(part.format("It rose."))).split("\n") == ["Title", *LINES, "It rose."]


@pytest.mark.parametrize("name", ["cookie-banner", "comment-body", "ad", "ad-slot-3", "siteFooter", "related_posts js-list", "x share-buttons"])
def test_names_of_other_parts_leave_them_out(name):
    assert main_text(page(f"<div class='{name}'><p>Not part of it.</p></div>")).split("\n") == ["Title", *LINES]


@pytest.mark.parametrize("piece", ['<a href="', "<b ", "<!-", "<", "<div><b>", "</b", "<li>"])
def test_broken_pages_take_time_in_proportion(piece):
    start = time.monotonic()
    assert main_text("<p>Text</p>" + piece * (1_000_000 // len(piece))).startswith("Text")
    assert time.monotonic() - start < 20


def test_what_follows_the_last_tag_is_text_up_to_a_comment():
    assert main_text("<p>One</p> 1 < 2 <!-- no <b") == "One\n1 < 2"
    assert main_text("<p>One</p><script>if (a < b") == "One"
