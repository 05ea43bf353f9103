"""Labelled pages to learn from: made-up layouts filled with made-up sentences.

The layouts mix semantic elements, named containers and plain ones. Blocks of the main
text begin with ``MARK``.
"""

from __future__ import annotations

import random

MARK = "\ue000"

#: Words that sites use in class names and ids, by the part of the page they name.
NAMES = {
    "main": "article content post entry story body main text page blog news single",
    "menu": "nav menu navbar navigation breadcrumb breadcrumbs tabs links toc pagination",
    "header": "header masthead top logo brand branding banner topbar site",
    "footer": "footer bottom copyright legal imprint colophon",
    "side": "sidebar aside side widget related recommended popular trending more rail tags",
    "notice": "notice cookie cookies consent gdpr alert popup modal warning message paywall",
    "advert": "ad ads advert advertisement adverts sponsored sponsor promo promotion banner commercial",
    "form": "form newsletter subscribe signup search login contact feedback survey",
    "comments": "comments comment replies reply discussion disqus responses respond thread",
    "share": "share social sharing follow buttons toolbar",
}
TAGS = {"main": ["article", "main"], "menu": ["nav"], "header": ["header"], "footer": ["footer"], "side": ["aside"],
        "form": ["form"]}


def _sentence(rng: random.Random, least: int, most: int) -> str:
    words = ["".join(rng.choice("aeiounrstl") for _ in range(rng.randint(1, 9))) for _ in range(rng.randint(least, most))]
    return " ".join(words).capitalize()


def _text(rng: random.Random, sentences: int) -> str:
    return " ".join(_sentence(rng, 1, 25) + rng.choice("...?!") for _ in range(sentences))


def _wrap(rng: random.Random, part: str, inner: str, plain: float) -> str:
    if rng.random() < plain:
        return f"<div>{inner}</div>"
    tag = rng.choice(TAGS[part]) if part in TAGS and rng.random() < 0.6 else rng.choice(["div", "div", "section"])
    if tag in TAGS.get(part, ()) and rng.random() < 0.6:
        return f"<{tag}>{inner}</{tag}>"
    name = "-".join(rng.sample(NAMES[part].split(), rng.choice([1, 1, 2])))
    return f'<{tag} {rng.choice(["class", "id"])}="{name}">{inner}</{tag}>'


def _side_part(rng: random.Random, part: str) -> str:
    if part in ("menu", "share") or part == "side" and rng.random() < 0.5:
        items = [f'<a href="/x">{_sentence(rng, 1, 4)}</a>' for _ in range(rng.randint(2, 8))]
        inner = "<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>" if rng.random() < 0.7 else " ".join(items)
    elif part == "footer":
        inner = f"&copy; {_text(rng, 1)}" if rng.random() < 0.6 else f"<p>{_text(rng, rng.randint(1, 3))}</p>"
    elif part == "form":
        inner = f'{_sentence(rng, 1, 8)}<label>{_sentence(rng, 1, 3)}</label><input><button>{_sentence(rng, 1, 2)}</button>'
    elif part == "comments":
        inner = f"<h3>{_sentence(rng, 1, 3)}</h3>" + "".join(
            f"<div><b>{_sentence(rng, 1, 2)}</b><p>{_text(rng, rng.randint(1, 4))}</p></div>" for _ in range(rng.randint(1, 5)))
    elif part == "header":
        inner = f"<{(t := rng.choice(['h1', 'div', 'p']))}>{_sentence(rng, 1, 6)}</{t}>"
    else:
        text = _text(rng, rng.randint(1, 3))
        inner = text if rng.random() < 0.5 else f"<p>{text}</p>"
    return _wrap(rng, part, inner, 0.0 if part in ("comments", "side", "notice", "advert", "form") else 0.1)


def labelled_page(rng: random.Random) -> str:
    """One page; every part but the main text may be missing."""
    def maybe(part: str, chance: float) -> list[str]:
        return [_side_part(rng, part)] if rng.random() < chance else []

    body = [f"<h1>{MARK}{_sentence(rng, 1, 12)}</h1>"] if rng.random() < 0.8 else []
    for _ in range(rng.randint(1, 12)):
        kind = rng.choice(["p"] * 8 + ["h2", "blockquote", "li"])
        text = _sentence(rng, 1, 8) if kind == "h2" else _text(rng, rng.choice([1, 1, 2, 5, 9]))
        body.append(f"<{kind}>{MARK}{text}" + (f"</{kind}>" if rng.random() < 0.8 else ""))
        body += maybe("advert", 0.06) + maybe("form", 0.02) + maybe("side", 0.03) + maybe("share", 0.02)
    inside = maybe("comments", 0.15)
    page = [*maybe("notice", 0.2), *maybe("header", 0.6), *maybe("menu", 0.7), *maybe("advert", 0.4), *maybe("side", 0.2),
            _wrap(rng, "main", "".join(body + inside), 0.1), *maybe("share", 0.2), *maybe("comments", 0.3),
            *maybe("form", 0.2), *maybe("side", 0.4), *maybe("advert", 0.2), *maybe("footer", 0.8), *maybe("notice", 0.1)]
    return f"<html><body>{''.join(page)}</body></html>"


def labelled_pages(pages: int = 800, seed: int = 1) -> list[str]:
    rng = random.Random(seed)
    return [labelled_page(rng) for _ in range(pages)]
