"""Labelled synthetic pages that cover layouts missing from the extractor's crawled training data.

The text is placeholder content; only the page structure and text lengths are meaningful.
"""

from random import Random

from footfall.llm.html_blocks import CONTENT, ROLE_WORDS

# Semantic HTML tag for each role that has one.
_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
    CONTENT: "article",
}
_ROLES_ABOVE_CONTENT = ("notice", "header", "menu", "advert", "sidebar")
_ROLES_WITHIN_CONTENT = ("advert", "sidebar", "form", "notice", "menu")
_ROLES_BELOW_CONTENT = ("sidebar", "comments", "form", "advert", "footer", "notice")


def generate_synthetic_pages(
    num_pages: int, seed: int = 0
) -> list[tuple[str, list[str]]]:
    """Generate pages as `(html, main content block texts)` tuples.

    Pages are split evenly between semantic tags, class names and bare `div`s.
    """
    styles = ("semantic", "classes", "bare")
    return [
        _PageGenerator(Random(f"{seed}/{i}"), styles[i % 3]).page()
        for i in range(num_pages)
    ]


class _PageGenerator:
    def __init__(self, rng: Random, style: str):
        self._random, self._style = rng, style
        self._main: list[str] = []

    def page(self) -> tuple[str, list[str]]:
        above = self._some(_ROLES_ABOVE_CONTENT, 0.6)
        article = self._article()
        below = self._some(_ROLES_BELOW_CONTENT, 0.6)
        if self._style != "bare" and self._random.random() < 0.3:
            article = (
                f"<main>{article}{self._some(('sidebar', 'comments'), 0.6)}</main>"
            )
        elif self._random.random() < 0.2:
            sidebar = self._chrome("sidebar", boxed=False)
            cells = self._random.sample([sidebar, article], 2)
            article = f"<table><tr><td>{'<td>'.join(cells)}</table>"
        wrapper = self._random.choice(["div"] * 7 + ["form"] * (self._style != "bare"))
        return (
            f"<body><{wrapper}>{above}{article}{below}</{wrapper}></body>",
            self._main,
        )

    def _article(self) -> str:
        parts = [self._main_block("h1", 1, 12)]
        num_paragraphs = self._random.randint(0, 12)
        if not num_paragraphs:
            self._main.append(self._sentence(20, 600))
            parts.append(self._main[-1])
        for _ in range(num_paragraphs):
            parts.append(self._main_block("p", 2, 120))
            match self._random.randrange(10):
                case 0 | 1:
                    tags = ("h2", "h3", "p", "div", "pre", "blockquote", "figcaption")
                    parts.append(self._main_block(self._random.choice(tags), 1, 14))
                case 2:
                    tag_pairs = (
                        ("ul", "li"),
                        ("ol", "li"),
                        ("tr", "td"),
                        ("section", "p"),
                    )
                    outer, inner = self._random.choice(tag_pairs)
                    items = "".join(self._main_block(inner, 1, 20) for _ in range(3))
                    parts.append(f"<{outer}>{items}</{outer}>")
                case 3 if self._style != "bare":
                    parts.append(
                        self._chrome(self._random.choice(_ROLES_WITHIN_CONTENT))
                    )
        if self._style != "bare":
            parts.append(self._some(("footer", "comments"), 0.2))
        return self._region(
            CONTENT, "".join(parts), announced=self._random.random() < 0.8
        )

    def _main_block(self, tag: str, min_words: int, max_words: int) -> str:
        self._main.append(text := self._sentence(min_words, max_words))
        first_word, space, rest = text.partition(" ")
        prefix = f"<a>{first_word}</a>" if self._random.random() < 0.2 else first_word
        return f"<{tag}>{prefix}{space}{rest}</{tag}>"

    def _some(self, roles: tuple[str, ...], probability: float) -> str:
        return "".join(
            self._chrome(role) for role in roles if self._random.random() < probability
        )

    def _chrome(self, role: str, boxed: bool = True) -> str:
        num_items = self._random.randint(1, 7)
        max_link_words = 6 if role == "sidebar" else 2
        links = [
            f"<a>{self._sentence(1, max_link_words)}</a> " for _ in range(num_items)
        ]
        link_list = (
            f"<ul><li>{'<li>'.join(links)}</ul>" if num_items % 3 else "".join(links)
        )
        heading_template = self._random.choice(
            ["<h1>{}</h1>", "<h3>{}</h3>", "<div>{}</div>", ""]
        )
        blurb = self._random.choice(["<p>{}</p>", "{}"]).format(self._sentence(3, 30))
        match role:
            case "menu":
                body = link_list
            case "header" | "sidebar":
                title = heading_template.format(self._sentence(1, 4))
                body = title + self._random.choice(
                    [link_list, blurb + link_list, link_list + blurb]
                )
            case "comments":
                body = "".join(self._comment() for _ in range(num_items))
            case _:
                body = blurb + self._random.choice(["", links[0]])
        return (
            self._region(role, body, announced=self._random.random() < 0.95)
            if boxed
            else body
        )

    def _comment(self) -> str:
        body = f"<div><a>{self._sentence(1, 2)}</a></div><p>{self._sentence(3, 70)}</p>"
        return self._region(CONTENT, body, announced=self._random.random() < 0.3)

    def _region(self, role: str, body: str, announced: bool) -> str:
        if self._style == "bare" or not announced:
            return f"<div>{body}</div>"
        if self._style == "semantic" and (tag := _SEMANTIC_TAGS.get(role)):
            return f"<{tag}>{body}</{tag}>"
        return (
            f'<div class="{self._random.choice(ROLE_WORDS[role].split())}">{body}</div>'
        )

    def _sentence(self, min_words: int, max_words: int) -> str:
        num_words = self._random.randint(min_words, max_words)
        punctuation = (
            "." if self._random.random() < (0.9 if max_words > 14 else 0.3) else ""
        )
        return (
            f"w{self._random.randrange(10**6)}{' words' * (num_words - 1)}{punctuation}"
        )
