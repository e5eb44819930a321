"""Where the main text of a page begins and ends, on pages made up for these tests."""

import time

import pytest

from ballotlens.llm.host_paths import extract_main_text, main_text, read_blocks

STORY = "".join(f"<p>Sentence {k} of a story that goes on for a while.</p>" for k in range(20))


def test_text_goes_on_after_a_self_closed_icon():
    texts = lambda page: [block[1] for block in read_blocks(page)]
    assert texts('<p>One <svg class="i" href="?a=b"/>two</p><p>three</p>') == ["One two", "three"]
    assert texts("<p>One <svg><path d='M0'/><title>icon</title></svg>two</p>") == ["One two"]


@pytest.mark.parametrize("page", [
    "<div class='content has-sidebar'>{}</div>",
    "<div class='no-sidebar'>{}</div><p>Printed in town.</p>",
    "<article class='post comments-open'>{}</article>",
    "<form action='/'><div class=page>{}<form class=search>Find</form></div></form>",
    "<div class='widget-area'><main>{}</main></div>",
    "<div class='widget'><form>{}</form></div>",
    "<div class='social-news'><article>{}</article></div><div class='related-posts'><article>Another one.</article></div>",
])
def test_a_mark_does_not_discard_the_article(page):
    asides = "<div id=comments>" + "<article class=comment-body>I read it twice, thanks.</article>" * 90 + "</div><div class=sidebar>About us.</div>"
    texts = [block[1] for block in read_blocks(f"<html><body>{page.format(STORY)}{asides}</body></html>")]
    assert [t for t in texts if t != "Printed in town."] == [f"Sentence {k} of a story that goes on for a while." for k in range(20)]


def test_pages_of_another_template_keep_their_article(spark):
    usual = f"<html><body><div class=post>{STORY}</div></body></html>"
    other = f"<html><body><div class=post><p>Read on below.</p></div><div class=report>{STORY}</div></body></html>"
    rows = [(k, address, usual if k % 5 else other) for k, address in enumerate(["http://a.example/"] * 10 + ["no address"] * 10)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(found) == 20 and all("Sentence 0 " in r.text and "Sentence 19 " in r.text for r in found)


@pytest.mark.parametrize("page", [
    "<div class=post><h1>Headline</h1><p>What it is about.</p><div class=body>{}</div></div>",
    "<div class=post><div class=top><h1>Headline</h1><p>What it is about.</p></div><div class=body>{}</div></div>",
    "<div class=post><h1>Headline</h1><p>What it is about.</p><ul><li><a href=/>Town, and all we wrote about it</a></ul><div class=body>{}</div></div>",
    "<main><h1>Headline</h1><p>What it is about.</p><article>{}</article></main>",
    "<h1>Headline</h1><p>What it is about.</p><article>{}</article>",
])
def test_headline_and_lead_stay_with_a_long_text(page):
    story = "".join(f"<p>Sentence {k} of a story that goes on for a while.</p>" for k in range(400))
    text = main_text(f"<html><body><ul><li><a href=/>Home</a></ul>{page.format(story)}</body></html>", None).split("\n")
    assert text[:3] == ["Headline", "What it is about.", "Sentence 0 of a story that goes on for a while."] and len(text) == 402


@pytest.mark.parametrize("page", [
    "<article><header><h1>Headline</h1><span>By A. Writer</span></header>{}</article>",
    "<div class=post><div class=entry-header><h1>Headline</h1><div>3 May</div></div><div class=entry-content>{}</div></div>",
    "<main><header><nav><a href=/>Up</a></nav><h1>Headline</h1></header>{}</main>",
])
def test_a_text_keeps_the_headline_in_its_own_header(page):
    site = "<header><h1>The Daily Example</h1></header><div class=site-header>Printed daily.</div>"
    text = main_text(f"<html><body>{site}{page.format(STORY)}</body></html>", None).split("\n")
    assert text == ["Headline", *(f"Sentence {k} of a story that goes on for a while." for k in range(20))]


def test_paragraphs_keep_their_text_whatever_their_names_are_about():
    marked = "<p class=related-work>Others have tried.</p><p class='share-price up'>It fell.</p><p title=don't>It's late.</p><p class=cookie-notice>We bake.</p>"
    text = main_text(f"<html><body><article>{STORY}{marked}</article></body></html>", None)
    assert text.endswith("for a while.\nOthers have tried.\nIt fell.\nIt's late.")


@pytest.mark.parametrize("piece", ["<ul>", "<div>", "<div>{} ", "<form>{} ", "<p \"", "<a '", "<p a=\"", "<i b='", "<", "<ul></li>", "<div class=comments>{} ", "<!-", "&"])
def test_broken_pages_take_time_in_proportion_to_their_length(piece):
    def seconds(length: int) -> float:
        page = "".join(piece.replace("{}", str(k)) for k in range(length // len(piece)))
        start = time.process_time()
        main_text(page, None)
        return time.process_time() - start

    assert seconds(1_000_000) < 30
