"""Made-up page layouts with known main text, from which the block labeller learns.

Names of elements and classes are those common on the web. Words are random, so
that only structure, length and typical boilerplate phrases tell blocks apart.
"""

from __future__ import annotations

import random

MAIN = (
    "article", "main", 'div class="content"', 'div class="post-body"', 'div id="article-text"', 'section class="entry"',
    'div class="story"', 'div role="main"', "article", "article")
AROUND = (
    "nav", "header", "footer", "aside", 'div class="ad"', 'div class="advert banner"', 'div class="sidebar"',
    'ul class="menu"', 'div class="cookie-notice"', 'div id="footer"', 'div id="header"', "form", 'div class="newsletter"',
    'div class="related"', 'div class="share social"', 'div class="promo sponsored"', 'div class="breadcrumb"')
WITHIN = (
    'div class="ad"', 'aside class="related"', 'div class="comments"', 'section id="comments"', 'div class="share"', "form",
    'div class="notice"', 'ol class="comment-list"')
PHRASES = (
    "Accept all cookies", "Subscribe to our newsletter", "All rights reserved.", "Privacy policy", "Share this", "Log in",
    "Advertisement", "Related stories", "Leave a comment", "Terms of use", "Read more")


def _words(rng: random.Random, low: int, high: int) -> str:
    def word() -> str:
        return "".join(rng.choice("bcdfglmnprst") + rng.choice("aeiouéü") for _ in range(rng.randint(1, 4)))

    text = " ".join(word() + ("," if rng.random() < 0.1 else "") for _ in range(rng.randint(low, high)))
    return text.capitalize() + rng.choice((".", ".", "", ""))


def _boilerplate(rng: random.Random, element: str) -> str:
    """An element with short links, phrases, or sentences like those of the main text."""
    inner = []
    for _ in range(rng.randint(1, 6)):
        text = rng.choice(PHRASES) if rng.random() < 0.3 else _words(rng, 1, 3) if rng.random() < 0.5 else _words(rng, 4, 40)
        inner.append(rng.choice((f"<li><a href='/x'>{text}</a></li>", f"<p>{text}</p>", text, f"<div>{text}</div>")))
    return f"<{element}>{''.join(inner)}</{element.split()[0]}>"


def page(rng: random.Random) -> tuple[str, str]:
    """A page, and the same page with every block outside the main text left out."""
    main, title = rng.choice(MAIN), f"<h1>{_words(rng, 2, 12)}</h1>"
    inner = [(title, True)]
    for _ in range(rng.choice((0, 1, 2, 4, 8, 16))):
        text = rng.choice(PHRASES) if rng.random() < 0.05 else _words(rng, 1, 80)
        inner.append((rng.choice((f"<p>{text}</p>", f"<p>{text}</p>", f"<p><b>{text}<br>", f"<h2>{text}</h2>",
                                  f"<ul><li>{text}</li></ul>", f"<blockquote>{text}</blockquote>")), True))
        if rng.random() < 0.1:
            inner.append((_boilerplate(rng, rng.choice(WITHIN)), False))
    before, after = ([_boilerplate(rng, rng.choice(AROUND)) for _ in range(rng.randint(0, 3))] for _ in range(2))
    open_main, close_main = f"<{main}>", f"</{main.split()[0]}>"
    wrapped = rng.random() < 0.3
    frame = ("<div class='page'>", "</div>") if wrapped else ("", "")
    whole = "".join((frame[0], *before, open_main, *(x for x, _ in inner), close_main, *after, frame[1]))
    wanted = "".join((frame[0], open_main, *(x for x, keep in inner if keep), close_main, frame[1]))
    return f"<html><body>{whole}</body></html>", f"<html><body>{wanted}</body></html>"
