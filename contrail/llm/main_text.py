"""Main text of web pages by a linear-chain conditional random field.

A page is a sequence of text blocks. Features of a block are the tags and
names around it and the shape of its text; the field scores each block as main
text or not, and how likely a label follows another, and the best sequence is
found with Viterbi's algorithm.

No page comes with labels, so the field is trained on pages built for it: text
from a sample of the corpus is set into layouts of many kinds, where it is
known what is article and what is menu, notice, advert or reader comment.
"""

from __future__ import annotations

import html
import random
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.page_blocks import Block, page_blocks
from contrail.llm.tables import hashed_sample

# Tag and names of elements that hold an article.
_ARTICLES = """
article | article post | article entry | main | main content | div content | div article body | div post content
div entry content | div story | section article | section content | div main text | div page content | div text
""".replace("\n", "|").split("|")
# Tag and names of elements that hold anything else, by kind.
_OTHERS = {
    "links": "nav | nav menu | ul menu | div nav | div navbar | div breadcrumb | div menu | div related | aside related | div tags | div share social | div pagination",
    "short": """header | div header | div masthead | div banner | footer | div footer | div copyright | div cookie notice | div consent
        div notice | div alert | div warning | div ad | div ads | div advert | div advertisement | div sponsored | div promo | aside ad
        div popup | div modal | div subscribe | div meta""".replace("\n", "|"),
    "form": "form | form search | form login | div newsletter form | div signup",
    "long": """aside | aside sidebar | div sidebar | div widget | div comments | section comments | div comment | ol comments | div reply
        div discussion | div disqus comments | div ad | footer | div cookie notice | div responses""".replace("\n", "|"),
}


def _element(spec: str, label: str, inner: str) -> str:
    tag, *names = spec.split()
    named = f' class="{" ".join(names)}"' if names else ""
    return f'<{tag}{named} data-label="{label}">{inner}</{tag}>'


def labelled_page(texts: list[str], chance: random.Random) -> str:
    """A page in a random layout that holds some of the texts; data-label says
    of each part whether it is main text."""

    def some(least: int, most: int) -> list[str]:
        return [html.escape(chance.choice(texts)) for _ in range(chance.randint(least, most))]

    def other() -> str:
        kind = chance.choice(list(_OTHERS))
        spec = chance.choice([x for x in _OTHERS[kind].split("|") if x.strip()])
        if kind == "links":
            inner = "".join(f'<li><a href="#">{" ".join(x.split()[:3])}</a></li>' for x in some(2, 7))
            inner = inner if spec.split()[0] == "ul" else f"<ul>{inner}</ul>"
        elif kind == "short":
            inner = " ".join(some(1, 1)[0].split()[: chance.randint(2, 25)])
        elif kind == "form":
            inner = "".join(f"<label>{' '.join(x.split()[:3])}</label><input>" for x in some(1, 3)) + "<button>OK</button>"
        else:
            inner = "".join(f"<p>{x}</p>" for x in some(1, 4))
        return _element(spec, "other", inner)

    title, body = " ".join(some(1, 1)[0].split()[:12]), [f"<p>{x}</p>" for x in some(1, 12)]
    for place, wrap in ((chance.randrange(len(body) + 1), w) for w in ("<h2>{}</h2>", "<ul><li>{}</li></ul>", "<blockquote>{}</blockquote>")):
        if chance.random() < 0.3:
            body.insert(place, wrap.format(" ".join(some(1, 1)[0].split()[:15])))
    if chance.random() < 0.4:  # within the article's own element
        body.insert(chance.randrange(len(body) + 1), other())
    article = _element(chance.choice([x for x in _ARTICLES if x.strip()]), "main", f"<h1>{title}</h1>{''.join(body)}")
    if chance.random() < 0.3:
        article = f"<div class='wrapper'>{article}{other()}</div>"
    around = [[other() for _ in range(chance.randint(1, 3))] for _ in range(2)]
    return f"<html><body>{''.join(around[0])}{article}{''.join(around[1])}</body></html>"


def _features(block: Block) -> list[str]:
    size = len(block.text)
    return ["any", f"own {block.tag}", *(f"in {tag}" for tag in block.tags), *(f"named {x}" for x in block.names),
            f"size {min(size, 1_000).bit_length()}", f"linked {round(4 * block.linked)}", f"stop {block.text[-1] in '.!?:;'}"]


class MainTextField:
    """A linear-chain conditional random field with labels 0 (other) and 1 (main)."""

    def __init__(self):
        self.weights: dict[str, float] = {}  # how much a feature speaks for main text
        self.moves = np.zeros((2, 2))

    def _scores(self, features: list[list[str]]) -> np.ndarray:
        scores = np.zeros((len(features), 2))
        scores[:, 1] = [sum(self.weights.get(f, 0.0) for f in own) for own in features]
        return scores

    def train(self, pages: Iterable[list[Block]], rounds: int = 12, rate: float = 0.2, decay: float = 1e-4) -> MainTextField:
        """Gradient steps on the log-likelihood of the pages' labels."""
        pages = [([_features(b) for b in page], np.array([b.label == "main" for b in page], dtype=int)) for page in pages if page]
        for _ in range(rounds):
            for features, labels in pages:
                scores = self._scores(features)
                size = len(scores)
                forward, backward = np.zeros((size, 2)), np.zeros((size, 2))
                forward[0] = scores[0]
                for k in range(1, size):
                    forward[k] = scores[k] + np.logaddexp(forward[k - 1, 0] + self.moves[0], forward[k - 1, 1] + self.moves[1])
                    j = size - 1 - k
                    after = scores[j + 1] + backward[j + 1]
                    backward[j] = np.logaddexp(self.moves[:, 0] + after[0], self.moves[:, 1] + after[1])
                total = np.logaddexp(*forward[-1])
                wrong = labels - np.exp(forward[:, 1] + backward[:, 1] - total)
                for own, step in zip(features, (rate * wrong).tolist(), strict=True):
                    for f in own:
                        self.weights[f] = self.weights.get(f, 0.0) * (1 - decay) + step
                if size > 1:
                    pairs = -np.exp(forward[:-1, :, None] + self.moves + (scores + backward)[1:, None, :] - total)
                    np.add.at(pairs, (np.arange(size - 1), labels[:-1], labels[1:]), 1)
                    self.moves += rate * pairs.mean(axis=0)
        return self

    def main_blocks(self, blocks: list[Block]) -> list[Block]:
        """The blocks labelled as main text in the likeliest sequence."""
        (a, b), (c, d) = self.moves.tolist()
        other, main, back = 0.0, 0.0, []
        for k, score in enumerate(self._scores([_features(x) for x in blocks])[:, 1].tolist()):
            if k:
                back.append((other + a < main + c, other + b < main + d))
                other, main = max(other + a, main + c), max(other + b, main + d)
            main += score
        label, found = main > other, []
        for k in range(len(blocks) - 1, -1, -1):
            if label:
                found.append(blocks[k])
            if k:
                label = back[k - 1][label]
        return found[::-1]


def learn_main_text(pages: DataFrame, sample_rows: int = 200, training_pages: int = 600, seed: int = 5) -> MainTextField:
    """A field trained on training_pages labelled pages, built from the text
    of at most sample_rows different pages, those with the smallest hash of their html."""
    texts = [b.text[:2_000] for page in hashed_sample(pages, "html", sample_rows) for b in page_blocks(page)] or ["Some text. It has two sentences."]
    chance = random.Random(seed)
    return MainTextField().train([page_blocks(labelled_page(texts, chance)) for _ in range(training_pages)])


def extract_main_text(pages: DataFrame, field: MainTextField) -> DataFrame:
    """page_id, url and text of every row of pages (page_id, url, html): the
    blocks of main text in page order, parted by an empty line. Null, empty and
    broken pages give what text they have, or ''. Long pages are read whole.
    Other columns are ignored."""

    def extracted(batches):
        for batch in batches:
            texts = ["\n\n".join(b.text for b in field.main_blocks(page_blocks(x or ""))) for x in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_pydict({"page_id": batch.column(0), "url": batch.column(1), "text": pa.array(texts, pa.string())})

    return (pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
            .mapInArrow(extracted, "page_id long, url string, text string"))
