"""Parse pages into a batch of DOM trees and extract features for boilerplate detection."""

from __future__ import annotations

import re
from collections.abc import Iterable
from enum import IntEnum
from functools import lru_cache

import numpy as np

from comeback.llm.dom import HEADINGS, TEXT, parse
from comeback.llm.text import sizes_to_bounds
from comeback.llm.tree_crf import TreeCrf, Trees


class NodeKind(IntEnum):
    TEXT = 0
    PARAGRAPH = 1
    CONTAINER = 2


class SemanticRole(IntEnum):
    """The role declared by an element's markup. See ``BoilerplateHint`` for boilerplate names."""

    NONE = 0
    BOILERPLATE = 1
    HEADER = 2
    CONTENT = 3
    MAIN = 4
    ARTICLE = 5


class BoilerplateHint(IntEnum):
    """How strongly an element's class, id or role indicates boilerplate."""

    NONE = 0
    HINTED = 1
    NAMED = 2


_PARAGRAPHS = HEADINGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure hgroup li ol p pre summary th ul".split()
)
_TAG_ROLES = {
    **dict.fromkeys(
        "aside dialog footer menu nav search".split(), SemanticRole.BOILERPLATE
    ),
    "article": SemanticRole.ARTICLE,
    "header": SemanticRole.HEADER,
    "main": SemanticRole.MAIN,
}

# Common keywords in class names, ids and roles. The ambiguous ones can also be topics, so they are
# only a weak hint when combined with an unknown word, as in "side-effects".
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts anuncio anuncios anzeige"
    " aside banner breadcrumb breadcrumbs comentario comentarios comment commentaire"
    " commentaires commenti commentlist comments complementary consent contentinfo cookie"
    " cookies dialog disqus footer gdpr kommentar kommentare login menu menubar modal nav"
    " navbar navigation newsletter overlay pager pagination paywall popup promo pubblicita"
    " publicidad publicite replies sidebar signup sponsor sponsored subscribe toolbar topbar"
    " werbung widget widgets".split()
)
_AMBIGUOUS_NAMES = frozenset(
    "alert copyright disclaimer discussion foot legal notice recommended related reply"
    " respond share sharing side social tags trending".split()
)
_HEADER_NAMES = frozenset({"head", "header", "masthead"})
_CONTENT_NAMES = frozenset(
    "article articlebody body content entry main post story text".split()
)

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# Keywords that also match as the prefix or suffix of a compound name, such as "topnav".
_COMPOUND_WORD_PART = re.compile(
    "^(?:cookie|footer|sidebar)|(?:comments?|content|footer|(?<!sub)header|menu|nav|sidebar)$"
)

# Headings that start a boilerplate section, and standalone advert labels.
_BOILERPLATE_HEADING = re.compile(
    r"[\W\d]*(?:(?:readers?'? |recent |user )?(?:comments?|replies)|\d responses"
    r"|(?:add|leave|post) a (?:comment|reply)|share this(?: \w+)?|you m(?:ay|ight) also like"
    r"|(?:more|popular|recent|recommended|related) (?:articles|links|news|posts|stories))[\W\d]*",
    re.IGNORECASE,
)
_ADVERT_LABELS = frozenset({"advertisement", "sponsored", "sponsored content"})
_LABEL_CHARS = 60

# Phrases typical of site notices. Notices are short, so only short text blocks are checked.
_NOTICE = re.compile(
    "©|all rights reserved|advertisement|cookies|privacy policy|sign in|sponsored|subscribe"
)
_NOTICE_CHARS = 200

# Prior log odds that a node is content. Training updates only weights its data has evidence for.
PRIOR_WEIGHTS = {
    "constant": -1.5,
    "in_boilerplate_tag": -10.0,
    "named": -10.0,
    "in_named": -3.0,
    "hinted_paragraphs": 0.0,
    "in_hinted_insert": 0.0,
    "hinted_beside_core": 0.0,
    "named_wrapper": 0.0,
    "in_article": 3.5,
    "in_main_article": 3.5,
    "beside_article": -4.0,
    "beside_main_article": -4.0,
    "in_content": 1.0,
    "in_core": 3.0,
    "in_titled_core": 0.0,
    "beside_core": -1.5,
    "link_share": -2.0,
    "link_list": -5.0,
    "length": 0.5,
    "share_of_page": 0.0,
    "in_paragraph": 0.5,
    "in_title": 2.0,
    "in_headline": 0.0,
    "notice": -2.0,
}

# Children, especially text nodes, tend to share their parent's label. Rows are the parent's states.
PRIOR = TreeCrf(
    np.array(list(PRIOR_WEIGHTS.values())),
    np.array([[[0, -1.5], [-1.5, 0]], [[0, -1.0], [-1.0, 0]], [[0, -0.5], [-0.5, 0]]]),
)


class Pages:
    """A batch of pages as flat node arrays; page ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, htmls: Iterable[str]) -> None:
        parsed = [parse(html, _has_boilerplate_name) for html in htmls]
        nodes = [node for page in parsed for node in page]
        self.bounds = sizes_to_bounds([len(page) for page in parsed])
        self.page = np.repeat(np.arange(len(parsed)), np.diff(self.bounds))
        self.texts = [node.text for node in nodes]
        self.own_chars = np.array([len(text) for text in self.texts], float)
        self._link_chars = np.array([node.link_chars for node in nodes], float)
        self._is_title = np.array([node.tag == "h1" for node in nodes])
        self._is_heading = np.array([node.tag in HEADINGS for node in nodes])
        self._elements = [(node.tag, node.names) for node in nodes]
        kinds, self._marks, self._naming = np.array(
            [_classify(*e) for e in self._elements]
        ).T
        parents = np.array([node.parent for node in nodes]) + self.bounds[self.page]
        self._shape = Trees(
            parents, np.array([node.depth for node in nodes]), kinds, np.empty(0)
        )
        self.chars = self.below(self.own_chars)
        self._mark_by_wording()

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree, including the node itself."""
        sums = values.astype(float)
        for nodes in reversed(self._shape.levels):
            np.add.at(sums, self._shape.parents[nodes], sums[nodes])
        return sums

    def within(self, flags: np.ndarray) -> np.ndarray:
        """Return a mask of nodes that are flagged or have a flagged ancestor."""
        inherited = flags.copy()
        for nodes in self._shape.levels:
            inherited[nodes] |= inherited[self._shape.parents[nodes]]
        return inherited

    def join_blocks(self, is_selected: np.ndarray) -> list[str]:
        """Join each page's selected text blocks with newlines, in document order."""
        lines: list[list[str]] = [[] for _ in self.bounds[1:]]
        for node in np.flatnonzero(is_selected & (self.own_chars > 0)).tolist():
            lines[self.page[node]].append(self.texts[node])
        return ["\n".join(page_lines) for page_lines in lines]

    def templates(self) -> list[frozenset]:
        """Return each page's template signature: the depth, tag and names of its containers."""
        signatures: list[set] = [set() for _ in self.bounds[1:]]
        for node in np.flatnonzero(self._shape.kinds == NodeKind.CONTAINER).tolist():
            tag, names = self._elements[node]
            signatures[self.page[node]].add(
                (self._shape.depths[node], tag, *_NAME_WORD.findall(names))
            )
        return list(map(frozenset, signatures))

    def declared_content(self) -> np.ndarray:
        """Flag article content using markup alone, on pages that declare exactly one article."""
        has_strong_hint = (
            self._own_naming(self._marks, self._naming) == BoilerplateHint.NAMED
        )
        in_boilerplate, in_article = self._regions(
            self._marks, self.within(has_strong_hint)
        )
        is_article_root = in_article & ~in_article[self._shape.parents]
        return in_article & ~in_boilerplate & (self._on_page(is_article_root) == 1)

    def trees(self) -> Trees:
        """Build the model input: the page trees with a feature vector for each node."""
        structure, roles = self._shape, self._marks
        hints = self._own_naming(roles, self._naming)
        in_strong_hint = self.within(hints == BoilerplateHint.NAMED)
        has_weak_hint = hints == BoilerplateHint.HINTED
        has_paragraph = (
            self.below(np.array([tag == "p" for tag, _ in self._elements])) > 0
        )
        is_widget = has_weak_hint & ~has_paragraph
        in_boilerplate, in_article = self._regions(roles, in_strong_hint)
        contains_article = self.below(in_article) > 0
        link_density = self.below(self._link_chars) / np.maximum(self.chars, 1)
        is_link_list = (link_density > 0.7) & (self.below(self._link_chars > 0) > 1)
        is_link_list &= (structure.depths > 0) & (self.below(self._is_title) == 0)
        is_link_list &= self.below((self.own_chars > 40) & (link_density < 0.5)) == 0
        is_notice = [
            0 < len(t) < _NOTICE_CHARS and _NOTICE.search(t.lower()) for t in self.texts
        ]
        in_content = self.within(roles >= SemanticRole.CONTENT) & ~in_boilerplate
        in_core = self.within(self._core(in_boilerplate, in_article)) & ~in_boilerplate
        in_title = self.within(self._is_title)
        is_article = (roles == SemanticRole.ARTICLE) & ~in_boilerplate
        has_heading = self.below(self._is_heading) > 0
        is_main = is_article & (has_heading | (self._on_page(is_article) == 1))
        in_boilerplate_role = self.within(roles == SemanticRole.BOILERPLATE)
        in_headline = self.within(self._headline(in_boilerplate, in_core))
        in_main_content = self.within(is_main) | in_headline | in_title
        # Pages with unnamed menus also have unnamed sidebars and comments, which can only be
        # detected by position.
        has_unnamed_menu = self._on_page(is_link_list & ~in_boilerplate) > 0
        features = {
            "constant": np.ones(len(roles)),
            "in_boilerplate_tag": in_boilerplate_role
            | (in_boilerplate & ~in_strong_hint),
            "named": hints == BoilerplateHint.NAMED,
            "in_named": in_strong_hint,
            "hinted_paragraphs": has_weak_hint & has_paragraph,
            "in_hinted_insert": self.within(is_widget),
            "hinted_beside_core": has_weak_hint & ~in_core & ~in_article,
            "named_wrapper": hints < self._naming,
            "in_article": in_article & ~in_boilerplate,
            "in_main_article": self.within(is_main)
            & ~self.within(in_boilerplate | is_widget),
            "beside_article": (self._on_page(in_article) > 0) & ~contains_article,
            "beside_main_article": (self._on_page(is_main) > 0)
            & (self.below(in_main_content) == 0),
            "in_content": in_content,
            "in_core": in_core,
            "in_titled_core": in_core & (self._on_page(in_headline) > 0),
            "beside_core": has_unnamed_menu
            & (self.below(in_core | in_content | in_title) == 0),
            "link_share": link_density * ~in_article,
            "link_list": self.within(is_link_list),
            "length": np.clip(np.log((self.chars + 1) / 60), -2, 2),
            "share_of_page": self.own_chars
            / np.maximum(self._on_page(self.own_chars), 1),
            "in_paragraph": self.within(structure.kinds == NodeKind.PARAGRAPH),
            "in_title": in_title,
            "in_headline": in_headline,
            "notice": np.array(is_notice, bool) & ~in_article,
        }
        matrix = np.column_stack([features[name] for name in PRIOR_WEIGHTS])
        return Trees(
            structure.parents,
            structure.depths,
            structure.kinds,
            matrix * (self.chars > 0)[:, None],
        )

    def _on_page(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.page, values)[self.page]

    def _mark_by_wording(self) -> None:
        """Mark advert labels and elements that start with a boilerplate heading as boilerplate."""
        parents = self._shape.parents
        char_offsets = np.cumsum(self.own_chars) - self.own_chars
        is_section_candidate = (self._shape.depths > 0) & (
            self.below(self._is_title) == 0
        )
        for block in np.flatnonzero(
            (self.own_chars > 0) & (self.own_chars <= _LABEL_CHARS)
        ):
            text = self.texts[block].lower()
            element = parents[block]
            if text in _ADVERT_LABELS:
                self._marks[block] = SemanticRole.BOILERPLATE
            if not self._is_heading[element]:
                continue
            for ancestor in (element, parents[element]):
                if char_offsets[ancestor] < char_offsets[block]:
                    break
                if is_section_candidate[ancestor] and _BOILERPLATE_HEADING.fullmatch(
                    text
                ):
                    self._marks[ancestor] = SemanticRole.BOILERPLATE

    def _own_naming(self, roles: np.ndarray, hints: np.ndarray) -> np.ndarray:
        """Return ``hints`` with the main content and its ancestors cleared.

        The names of those elements describe the whole page. On a page with a heading or a declared
        article, the main content is the top-scoring container. Prose scores are square-rooted, and
        text in an innermost boilerplate-named element is down-weighted unless the element has a
        title or is content with a heading. This stops long comments outweighing a short article.
        """
        has_strong_hint = hints == BoilerplateHint.NAMED
        is_content = roles >= SemanticRole.CONTENT
        has_heading = self.below(self._is_heading) > 0
        has_title = self.below(self._is_title) > 0
        has_content_heading = has_title | (is_content & has_heading)
        is_penalized = (
            has_strong_hint & (self.below(has_strong_hint) == 1) & ~has_content_heading
        )
        is_eligible = ~self.within(roles == SemanticRole.BOILERPLATE)
        weights = np.where(self.within(is_penalized), 0.01, 1) * ~self.within(
            self._is_heading
        )
        scores = np.sqrt(self._prose_scores(is_eligible, weights))
        scores *= 1 + np.count_nonzero(
            [self.within(is_content), has_heading, has_title], axis=0
        )
        scores *= np.where(
            self.within(has_strong_hint & ~has_title & (roles < SemanticRole.MAIN)),
            0.5,
            1,
        )
        prose = (self.own_chars - self._link_chars) * is_eligible * weights
        is_main_content = self._best(scores) | is_penalized & (
            self.below(prose) > self._on_page(prose) / 2
        )
        is_main_content &= (
            self._on_page((roles >= SemanticRole.MAIN) | self._is_heading) > 0
        )
        return hints * (self.below(is_main_content | (roles == SemanticRole.MAIN)) == 0)

    def _headline(self, in_boilerplate: np.ndarray, in_core: np.ndarray) -> np.ndarray:
        """Flag headings that precede the core container's prose with no other prose in between."""
        is_prose = self.own_chars > self._link_chars
        is_prose &= ~self.within(self._is_heading | in_boilerplate)
        prose_offsets = np.cumsum(is_prose) - is_prose
        core_offsets = np.where(is_prose & in_core, prose_offsets, len(prose_offsets))
        core_starts = np.minimum.reduceat(core_offsets, self.bounds[:-1])
        return (
            self._is_heading
            & ~in_boilerplate
            & (prose_offsets == core_starts[self.page])
        )

    def _regions(
        self, roles: np.ndarray, in_strong_hint: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the nodes in declared boilerplate and in the page's declared article."""
        parents = self._shape.parents
        contains_title = self.below(self._is_title) > 0
        in_boilerplate = self._in_boilerplate(roles, contains_title) | in_strong_hint
        is_eligible = ~in_boilerplate & (self.chars > 0)
        is_article = is_eligible & (roles == SemanticRole.ARTICLE)
        in_main = self.within(is_eligible & (roles == SemanticRole.MAIN))
        prose = (self.own_chars - self._link_chars) * ~in_boilerplate
        # Untitled articles next to or nested in the titled article are teasers or comments, unless
        # the titled article has almost no prose of its own.
        in_titled = self.within(is_article & contains_title)
        in_untitled = self.within(is_article & ~contains_title)
        own_prose = prose * (in_titled & ~in_untitled & ~self._is_heading[parents])
        in_boilerplate |= in_untitled & (self._on_page(own_prose) > _LABEL_CHARS)
        in_article = self.within(is_article & ~in_boilerplate)
        # If no article has a title, ignore articles that contain little of the page's prose.
        has_titled_article = self._on_page(in_titled) > 0
        has_article = has_titled_article | (
            self._on_page(prose * in_article) > self._on_page(prose) / 4
        )
        in_article |= self.within(
            self._is_title & is_eligible & in_main & ~has_titled_article
        )
        return in_boilerplate, np.where(has_article, in_article, in_main)

    def _in_boilerplate(
        self, roles: np.ndarray, contains_title: np.ndarray
    ) -> np.ndarray:
        contains_heading = self.below(self._is_heading) > 0
        is_content_header = contains_title & self.within(roles >= SemanticRole.CONTENT)
        is_content_header |= contains_heading & self.within(
            roles == SemanticRole.ARTICLE
        )
        is_boilerplate = (roles == SemanticRole.BOILERPLATE) | (
            (roles == SemanticRole.HEADER) & ~is_content_header
        )
        # An unclosed element may contain the whole article.
        is_large = (self.chars > self._on_page(self.own_chars) / 2) & (
            roles != SemanticRole.HEADER
        )
        is_boilerplate &= ~(is_large & contains_title) & (
            self.below(roles == SemanticRole.MAIN) == 0
        )
        return self.within(is_boilerplate)

    def _core(self, in_boilerplate: np.ndarray, in_article: np.ndarray) -> np.ndarray:
        """Flag each page's top-scoring container, favouring nearby prose, few links and a title."""
        is_eligible = ~in_boilerplate & (in_article | (self._on_page(in_article) == 0))
        return self._best(self._prose_scores(is_eligible))

    def _best(self, scores: np.ndarray) -> np.ndarray:
        page_max = np.maximum.reduceat(scores, self.bounds[:-1])[self.page]
        return (scores == page_max) & (page_max > 0)

    def _prose_scores(
        self, is_eligible: np.ndarray, weights: np.ndarray | float = 1
    ) -> np.ndarray:
        """Score each container as a main content candidate, based on the eligible nodes."""
        structure = self._shape
        container = structure.parents.copy()
        for nodes in structure.levels:
            parents = structure.parents[nodes]
            is_container = structure.kinds[parents] == NodeKind.CONTAINER
            container[nodes] = np.where(is_container, parents, container[parents])

        def sum_by_container(values: np.ndarray) -> np.ndarray:
            return np.bincount(
                container, values * (structure.depths > 0), len(container)
            )

        direct_prose = sum_by_container(
            (self.own_chars - self._link_chars) * is_eligible * weights
        )
        # Treat a container with a single text block as a paragraph.
        has_single_block = (self.below(self.own_chars > 0) == 1) & (
            structure.depths > 0
        )
        title_counts = sum_by_container(self._is_title & is_eligible)
        title_counts += sum_by_container(title_counts * has_single_block)
        scores = direct_prose * (1 - 0.5 * has_single_block) + 0.6 * sum_by_container(
            direct_prose
        )
        scores *= np.where(title_counts > 0, 4, 1) * np.where(
            structure.depths > 0, 1, 0.5
        )
        link_block_counts = self.below(
            (self._link_chars > self.own_chars / 4) & is_eligible
        )
        block_counts = self.below((self.own_chars > 0) & is_eligible)
        return scores * (1 - link_block_counts / np.maximum(block_counts, 1)) ** 1.5


def _has_boilerplate_name(names: str) -> bool:
    _, role, hint = _classify("div", names)
    return role == SemanticRole.HEADER or hint != BoilerplateHint.NONE


@lru_cache(maxsize=4096)
def _classify(tag: str, names: str) -> tuple[int, int, int]:
    kind = (
        NodeKind.TEXT
        if tag == TEXT
        else NodeKind.PARAGRAPH if tag in _PARAGRAPHS else NodeKind.CONTAINER
    )
    words_per_name = [_tokenize_name(name.rpartition("=")[2]) for name in names.split()]
    words = set().union(*words_per_name)
    role = (
        SemanticRole.MAIN
        if "role=main" in names.split()
        else _TAG_ROLES.get(tag, SemanticRole.NONE)
    )
    if words & _HEADER_NAMES and not role and kind == NodeKind.CONTAINER:
        role = (
            SemanticRole.CONTENT
            if words & (_CONTENT_NAMES - {"main"})
            else SemanticRole.HEADER
        )
    elif words & _CONTENT_NAMES and not role:
        role = SemanticRole.CONTENT
    # Some sites wrap the whole page in a form, so treat that tag as a hint rather than a role.
    hint = (
        BoilerplateHint.NAMED
        if tag == "form"
        else max(map(_naming, words_per_name), default=BoilerplateHint.NONE)
    )
    return int(kind), int(role), int(hint)


def _tokenize_name(name: str) -> set[str]:
    words = {word.lower() for word in _NAME_WORD.findall(name)}
    return words | {
        part for word in words for part in _COMPOUND_WORD_PART.findall(word)
    }


def _naming(words: set[str]) -> BoilerplateHint:
    if words & _BOILERPLATE_NAMES or (words and words <= _AMBIGUOUS_NAMES):
        return BoilerplateHint.NAMED
    return BoilerplateHint.HINTED if words & _AMBIGUOUS_NAMES else BoilerplateHint.NONE
