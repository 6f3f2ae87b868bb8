"""Labelled example pages to train the main-text extractor on.

The pages are composed, not collected: made-up words in the layouts that articles, blogs, shops and forums commonly
use. Every part carries data-main="yes" or "no". Pages annotated by hand in the same way can be added to them.
"""

from __future__ import annotations

import random

# Names that sites give to the container of the article, and to parts that are none of it.
CONTENT_NAMES = "content main-content article article-body post post-content entry entry-content story story-body text body page-content blog-post markdown-body".split()
PARTS = {
    "menu": "nav navbar menu main-menu navigation breadcrumb breadcrumbs topbar toolbar tabs pagination pager toc".split(),
    "header": "header site-header page-header masthead banner logo branding top".split(),
    "footer": "footer site-footer page-footer copyright colophon bottom legal credits".split(),
    "sidebar": "sidebar side aside widget widgets right-column left-column related related-posts recommended popular trending more-stories tags".split(),
    "notice": "notice cookie cookies cookie-banner cookie-notice consent gdpr alert popup modal overlay message warning disclaimer paywall".split(),
    "advert": "ad ads advert advertisement adsense ad-slot sponsor sponsored promo promotion commercial affiliate".split(),
    "form": "form search search-form newsletter subscribe signup login contact-form".split(),
    "comments": "comments comment comment-list commentlist responses replies reply discussion disqus reader-comments".split(),
    "share": "share social social-share sharing follow buttons meta byline author-box".split(),
}
_TAGS = {"menu": ["nav", "div", "ul"], "header": ["header", "div"], "footer": ["footer", "div"],
         "sidebar": ["aside", "div", "section"], "notice": ["div", "aside", "section", "dialog"], "advert": ["div", "aside", "section"],
         "form": ["form", "div"], "comments": ["section", "div", "ol"], "share": ["div", "ul"]}
_SYLLABLES = "an ar be con da del en er es fi ga hu in ka lo ma ne on per qui re sen ti un ver wa zu".split()


class _Writer:
    def __init__(self, seed: int):
        self.r = random.Random(seed)

    def words(self, low: int, high: int) -> str:
        r = self.r
        words = ["".join(r.choices(_SYLLABLES, k=r.randint(1, 3))) for _ in range(r.randint(low, high))]
        text = " ".join(w + r.choice(["", "", "", "", "", "", ",", "."]) for w in words)
        return text.capitalize() + r.choice([".", ".", "", "!", "?"])

    def prose(self) -> str:
        return self.words(*self.r.choice([(1, 6), (5, 20), (20, 80)]))

    def links(self, tag: str) -> str:
        return "".join(f'<{tag}><a href="/x">{self.words(1, 3)}</a></{tag}>' for _ in range(self.r.randint(1, 7)))

    def article_parts(self, depth: int = 0) -> str:
        r, out = self.r, []
        for _ in range(r.randint(1, 9)):
            kind = r.random()
            if kind < 0.65:
                text = self.prose()
                if r.random() < 0.2:
                    text = f'<b>{self.words(1, 4)}</b> {text} <a href="/y">{self.words(1, 3)}</a>'
                out.append(f"<p>{text}" + ("</p>" if r.random() < 0.9 else ""))
            elif kind < 0.75:
                level = r.choice(["h2", "h3", "h4"])
                out.append(f"<{level}>{self.words(1, 8)}</{level}>")
            elif kind < 0.82:
                items = r.choice(["ul", "ol"])
                out.append(f"<{items}>" + "".join(f"<li>{self.words(1, 15)}</li>" for _ in range(r.randint(1, 5))) + f"</{items}>")
            elif kind < 0.87:
                out.append(f"<blockquote>{self.prose()}</blockquote>")
            elif kind < 0.9:
                out.append(f"<figure><img src='i.png'><figcaption>{self.words(2, 9)}</figcaption></figure>")
            elif kind < 0.93:
                out.append("<table>" + "".join(f"<tr><td>{self.words(1, 3)}</td><td>{self.words(1, 3)}</td></tr>" for _ in range(3)) + "</table>")
            elif kind < 0.95:
                out.append(f"<pre>{self.words(2, 12)}</pre>")
            elif depth < 2:
                out.append(f"<{(t := r.choice(['section', 'div']))}>{self.article_parts(depth + 1)}</{t}>")
        return "".join(out)

    def part(self, kind: str) -> str:
        """A part that is not the article; either its tag or its name tells what it is, or both."""
        r = self.r
        tag = r.choice(_TAGS[kind])
        telling = tag in ("nav", "header", "footer", "aside", "form", "dialog")
        name = "" if telling and r.random() < 0.5 else f' {r.choice(["class", "class", "id"])}="{r.choice(PARTS[kind])}"'
        if kind == "menu" or kind in ("sidebar", "footer", "share", "header") and r.random() < 0.4:
            inner = self.links("li") if tag in ("ul", "ol") else r.choice([f"<ul>{self.links('li')}</ul>", self.links("span")])
        elif kind == "comments":
            inner = "".join(f"<{(t := 'li' if tag == 'ol' else 'div')}{r.choice(['', ' class=comment'])}><p>{self.prose()}</p></{t}>" for _ in range(r.randint(1, 5)))
            inner = r.choice(["", f"<h3>{self.words(1, 2)}</h3>"]) + inner
        elif kind == "form":
            inner = f"<label>{self.words(1, 3)}</label><input name=q><button>{self.words(1, 2)}</button><p>{self.words(1, 12)}</p>"
        else:
            level = r.choice(["h1", "h2", "h3", "h4"])
            inner = r.choice([self.prose(), f"<p>{self.prose()}</p>", f"<{level}>{self.words(1, 3)}</{level}><p>{self.prose()}</p>",
                              f"<{level}>{self.words(1, 3)}</{level}>",
                              f"<p>{self.prose()}</p><p>{self.prose()}</p>"])
        return f'<{tag}{name} data-main="no">{inner}</{tag}>'

    def page(self) -> str:
        r = self.r
        some = lambda kinds, share: "".join(self.part(k) for k in kinds if r.random() < share)
        title = self.words(2, 10)
        heading = f"<h1>{title}</h1>" if r.random() < 0.9 else ""
        halves = [self.article_parts() for _ in range(2)]
        inside = some(r.sample(["advert", "share", "sidebar", "notice", "comments", "form", "menu"], 3), 0.15)
        after = some(["share", "comments"], 0.15)
        tag = r.choice(["article", "article", "main", "div", "section"])
        named = tag in ("div", "section") or r.random() < 0.3
        name = f' {r.choice(["class", "id"])}="{r.choice(CONTENT_NAMES)}"' if named else ""
        body = f'<{tag}{name} data-main="yes">{heading}{halves[0]}{inside}{halves[1]}{after}</{tag}>'
        if r.random() < 0.3:
            body = f'<{(t := r.choice(["main", "div"]))}{r.choice(["", " class=wrapper", " id=page", " class=container"])}>{body}</{t}>'
        before = some(["notice", "header", "menu", "advert", "form"], 0.45)
        below = some(["sidebar", "comments", "advert", "form", "notice", "footer"], 0.4)
        if r.random() < 0.15:  # columns laid out as a table
            menu = f'<td class="{r.choice(PARTS["menu"] + PARTS["sidebar"])}" data-main="no">{self.links("span")}</td>'
            body = f"<table><tr>{menu}<td>{body}</td></tr></table>"
        return (f'<!DOCTYPE html><html><head data-main="no"><title>{title}</title><style>p{{}}</style></head>'
                f"<body>{before}{body}{below}</body></html>")


def example_pages(count: int = 600, seed: int = 3) -> list[str]:
    """`count` labelled pages, the same for the same seed."""
    writer = _Writer(seed)
    return [writer.page() for _ in range(count)]
