"""Labelled example pages that the main-text classifier learns from.

The pages are made up: random words in the layouts that web sites commonly use,
with and without telling class names. Elements of the main text carry the
attribute ``data-main``, which is the label and never a feature.
"""

from __future__ import annotations

import random

_SYLLABLES = "an ba ce do el fi gu ha in jo ka le mi no or pa qui re si to un ve wa xi yo zu stra ent ing ed".split()
_NAMES = {
    "nav": ["nav", "menu", "main-menu", "navbar", "breadcrumbs", "navigation"],
    "header": ["header", "site-header", "masthead", "topbar", "banner"],
    "footer": ["footer", "site-footer", "copyright", "legal"],
    "aside": ["sidebar", "side", "widget", "related", "trending", "right-rail"],
    "ad": ["ad", "ads", "advert", "ad-slot", "sponsored", "promo"],
    "notice": ["cookie-notice", "consent", "alert", "popup", "newsletter", "notice"],
    "comments": ["comments", "comment-list", "replies", "discussion", "disqus", "reader-comments"],
    "form": ["search", "login", "signup-form", "contact", "form"],
    "share": ["share", "social", "tags", "byline", "author-box"],
    "main": ["content", "post", "entry", "story", "article-body", "text", "main", "page"],
}


class _Maker:
    def __init__(self, seed: int):
        self.r = random.Random(seed)

    def words(self, low: int, high: int) -> str:
        r = self.r
        out = ["".join(r.choices(_SYLLABLES, k=r.randint(1, 4))) for _ in range(r.randint(low, high))]
        marks = r.random() < 0.85
        text = " ".join(w + r.choice([".", ",", "", "", "", "", "", ""]) if marks else w for w in out)
        return text.capitalize() + ("." if marks else "")

    def named(self, kind: str, inner: str, tags: tuple[str, ...] = ("div",), always: bool = False) -> str:
        tag = self.r.choice(tags)
        name = self.r.choice(_NAMES[kind])
        plain = tag not in ("div", "section", "ul") and not always and self.r.random() < 0.6
        return f"<{tag}>{inner}</{tag}>" if plain else f'<{tag} {self.r.choice(["class", "id"])}="{name}">{inner}</{tag}>'

    def links(self, low: int, high: int) -> str:
        items = [f'<a href="/">{self.words(1, 3)}</a>' for _ in range(self.r.randint(low, high))]
        return "<ul>" + "".join(f"<li>{x}</li>" for x in items) + "</ul>" if self.r.random() < 0.8 else " ".join(items)

    def paragraphs(self, low: int, high: int, longest: int) -> str:
        return "".join(f"<p>{self.words(1, self.r.choice([5, 20, longest]))}</p>" for _ in range(self.r.randint(low, high)))

    def part(self, kind: str) -> str:
        r = self.r
        if kind == "nav":
            return self.named("nav", self.links(2, 12), ("nav", "nav", "div"))
        if kind == "header":
            return self.named("header", f"<h{r.choice('12')}>{self.words(1, 4)}</h1>" + (self.links(0, 6) if r.random() < 0.5 else f"<p>{self.words(2, 9)}</p>"), ("header", "div"))
        if kind == "footer":
            inner = f"&copy; {self.words(1, 12)}" if r.random() < 0.6 else f"<p>{self.words(3, 30)}</p>" + self.links(0, 8)
            return self.named("footer", inner, ("footer", "footer", "div"))
        if kind == "aside":
            return self.named("aside", f"<h3>{self.words(1, 4)}</h3>" + (self.links(2, 8) if r.random() < 0.6 else self.paragraphs(1, 4, 40)), ("aside", "div"))
        if kind == "ad":
            return self.named("ad", self.words(2, 30) if r.random() < 0.7 else self.paragraphs(1, 2, 30), ("div", "section", "aside"), True)
        if kind == "notice":
            return self.named("notice", f"<p>{self.words(5, 40)}</p>" if r.random() < 0.5 else self.words(5, 40), ("div", "section"))
        if kind == "form":
            return f'<form action="/">{self.words(1, 8)}<p><label>{self.words(1, 3)}</label><input></p></form>'
        if kind == "share":
            return self.named("share", self.links(1, 5) if r.random() < 0.5 else self.words(1, 8), ("div", "ul"))
        each = [
            f'<{t} class="{r.choice(["comment", "reply", "comment-body"])}"><p>{self.words(1, 2)}</p>{self.paragraphs(1, 3, 60)}</{t}>'
            for t in [r.choice(["div", "li", "article"])]
            for _ in range(r.randint(1, 6))
        ]
        return self.named("comments", f"<h3>{self.words(1, 3)}</h3>" + "".join(each), ("section", "div", "ol"), True)

    def main(self) -> str:
        r, out = self.r, []
        title = f"<h1 data-main>{self.words(1, 12)}</h1>"
        out.append(f"<header data-main>{title}</header>" if r.random() < 0.2 else title if r.random() < 0.9 else "")
        for _ in range(r.choice([1, 2, 4, 8, 15])):
            kind = r.random()
            if kind < 0.8:
                lead = "<b>" if r.random() < 0.2 else ""
                out.append(f"<p data-main>{lead}{self.words(1, r.choice([4, 15, 60, 150]))}" + r.choice(["</p>", "</p>", "</p>", "<br>"]))
            elif kind < 0.87:
                out.append(f"<h2 data-main>{self.words(1, 8)}</h2>")
            elif kind < 0.94:
                out.append("<ul data-main>" + "".join(f"<li data-main>{self.words(1, 20)}</li>" for _ in range(r.randint(1, 6))) + "</ul>")
            elif kind < 0.97:
                out.append(f"<blockquote data-main><p data-main>{self.words(3, 50)}</p></blockquote>")
            else:
                out.append(self.part(r.choice(["ad", "aside", "share", "notice", "form"])))
        if r.random() < 0.25:
            out.append(self.part(r.choice(["share", "comments", "footer"])))
        tag = r.choice(["article", "article", "main", "div", "div", "section"])
        named = tag in ("div", "section") and r.random() < 0.8 or r.random() < 0.3
        return f'<{tag} class="{r.choice(_NAMES["main"])}" data-main>' * named + f"<{tag} data-main>" * (not named) + "".join(out) + f"</{tag}>"

    def page(self) -> str:
        r = self.r
        before = [self.part(k) for k in ("notice", "header", "nav", "ad", "form", "aside") if r.random() < 0.45]
        after = [self.part(k) for k in ("comments", "aside", "ad", "form", "nav", "notice") if r.random() < 0.35]
        r.shuffle(before)
        body = "".join(before) + self.main() + "".join(after)
        if r.random() < 0.35:
            body = f'<div class="{r.choice(["wrapper", "container", "page", "site"])}">{body}</div>'
        return f"<html><body>{body}{self.part('footer') if r.random() < 0.85 else ''}</body></html>"


def example_pages(count: int, seed: int = 7) -> list[str]:
    maker = _Maker(seed)
    return [maker.page() for _ in range(count)]
