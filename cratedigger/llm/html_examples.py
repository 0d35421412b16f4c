"""Pages with known main text, made up in many layouts, to learn from."""

from __future__ import annotations

from random import Random

# Ways in which sites write each part: element and attributes.
PARTS = {
    "menu": ("nav", 'div class="menu"', 'div id="navigation"', 'ul class="nav-bar"', "header", 'div class="topbar"', "div"),
    "header": ("header", 'div id="header"', 'div class="masthead"', 'div class="site-header"'),
    "notice": ('div class="cookie-notice"', 'div role="alert"', 'div id="consent"', 'section class="notice"', "dialog"),
    "advert": ('div class="ad"', 'div class="ads-box"', 'aside class="sponsored"', 'div id="advert"', 'section class="promo"'),
    "sidebar": ("aside", 'div class="sidebar"', 'div id="related"', 'section class="widget recommended"'),
    "form": ("form", 'form class="newsletter"', 'div class="signup"', 'div class="login-form"'),
    "comments": ('section id="comments"', 'div class="comment-list"', 'div class="replies"', 'ol class="discussion"', 'div id="respond"'),
    "footer": ("footer", 'div id="footer"', 'div class="copyright"', 'div class="site-footer"'),
}
MAIN = ("article", "main", 'div class="content"', 'div id="main-text"', 'div class="post-body"', 'section class="story"', "div", 'td class="text"')


def words(random: Random, count: int) -> str:
    """Prose-like text: only its lengths and punctuation matter."""
    found = ["x" * random.randint(1, 9) + random.choices(("", ",", "."), (12, 1, 1))[0] for _ in range(count)]
    return " ".join(found).capitalize() + random.choice((".", ".", ""))


def element(tag: str, inner: str) -> str:
    return f"<{tag}>{inner}</{tag.split()[0]}>"


def links(random: Random) -> str:
    count = random.randint(2, 9)
    wrap = random.choice(("li", "li", "span", "div"))
    found = "".join(element(wrap, f'<a href="/x">{words(random, random.randint(1, 4))}</a>') for _ in range(count))
    return element("ul", found) if wrap == "li" else found


def part(random: Random, name: str) -> str:
    """One part around the main text."""
    prose = words(random, random.randint(3, 25))
    inner = {
        "menu": lambda: links(random),
        "header": lambda: prose[:60] + random.choice(("", links(random))),
        "notice": lambda: element("p", prose) + '<a href="/x">ok</a>',
        "advert": lambda: random.choice((prose, element("p", prose), f'<a href="/x">{prose}</a>')),
        "sidebar": lambda: element("h3", words(random, 2)) + random.choice((links(random), element("p", prose) + links(random))),
        "form": lambda: element("label", words(random, 3)) + "<input>" + random.choice(("", element("p", prose))),
        "comments": lambda: "".join(element(random.choice(("div", "li", 'div class="comment"')), element("b", words(random, 1)) + element(
            "p", words(random, random.randint(3, 80)))) for _ in range(random.randint(1, 6))),
        "footer": lambda: "&copy; " + prose + random.choice(("", links(random))),
    }[name]()
    return element(random.choice(PARTS[name]), inner)


def main_text(random: Random) -> str:
    """Headings, paragraphs, lists and tables of an article, marked for the labels."""
    found = [element(random.choice(("h1", "h2")), words(random, random.randint(2, 12)))] * (random.random() < 0.8)
    for _ in range(random.choice((1, 2, 4, 8, 15))):
        kind = random.random()
        text = words(random, random.choice((1, 4, 20, 60, 150)))
        if kind < 0.8:
            found.append(element(random.choice(("p", "p", "p", "div", "blockquote")), text.replace(" ", ' <a href="/x">xx</a> ', random.random() < 0.2)))
        elif kind < 0.9:
            found.append(element("ul", "".join(element("li", words(random, random.randint(2, 20))) for _ in range(4))))
        else:
            found.append(element("h3", words(random, 4)) + element("p", text))
    return "".join(found)


def example_page(seed: int) -> tuple[str, str, str]:
    """A page in three pieces: what stands before the main text, the main text's element, and what stands after it."""
    random = Random(seed)
    before = [part(random, name) for name in ("header", "menu", "notice", "advert", "sidebar") if random.random() < 0.5]
    after = [part(random, name) for name in ("sidebar", "form", "comments", "advert", "footer") if random.random() < 0.5]
    return "<body>" + "".join(before), element(random.choice(MAIN), main_text(random)), "".join(after) + "</body>"
