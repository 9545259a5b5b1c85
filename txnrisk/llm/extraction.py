"""Extract the main text of web pages using container paths shared across the pages of a host.

Scoring a page in isolation is unreliable: a long comment thread can outscore a short article, and a notice inside an
article may have no recognizable name. However, a host builds its pages from a few templates. Each page therefore first
votes for a *lead*, the path of its highest-scoring container, and for *companions*, the sibling containers that hold
more of the article. It also emits text hashes for the named containers inside them. Votes are aggregated per host, a
container that repeats the same text under many different titles is classified as boilerplate (*furniture*), and a
second pass extracts the text using the selected paths.
"""

from collections.abc import Collection, Sequence

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    inline_outer,
    octet_length,
    sort_array,
    struct,
    when,
)

from txnrisk.llm.frames import broadcast_if_small, make_row_udf, join_lookup
from txnrisk.llm.markup import CONTAINER_TAGS, ROOT_ID, Block, parse_outline
from txnrisk.llm.roles import ElementRole
from txnrisk.llm.urls import extract_host
from txnrisk.runtime import materialize

MIN_VOTES = 3
MIN_VOTE_SHARE = 0.25

# A container scores its own prose in full plus this fraction of its children's scores, so a pure wrapper never wins.
INHERITED_SHARE = 0.6
TAG_WEIGHTS = {"article": 4.0, "main": 1.2}
# Score multipliers for likely boilerplate containers: (if it wraps something that looks like content, otherwise).
ROLE_PENALTIES = {ElementRole.LAYOUT: (0.8, 0.05), ElementRole.INTRUSION: (0.02, 0.005)}
# A page is all boilerplate if its best container scores at most this, and far below its own prose length.
BOILERPLATE_SCORE = 10
# An unnamed sibling counts as a companion if it scores more than this fraction of the lead's score.
COMPANION_SHARE = 0.25

_VOTES_SCHEMA = "array<struct<kind string, path string, title long, saying long>>"


def _hash_text(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode(errors="replace")) >> 1


class Page:
    """A parsed page with per-container `scores` and `best`, the main container chosen without host-level votes."""

    def __init__(self, html: str | None):
        self.outline = parse_outline(html)
        containers = self.outline.containers
        n_containers = len(self.outline.containers)
        self.scores = [0.0] * n_containers
        self.prose = [0] * n_containers
        self._penalties = [1.0] * n_containers
        self._wraps_content = [
            container.tag in TAG_WEIGHTS or container.role == ElementRole.PART
            for container in containers
        ]
        for block in self.outline.blocks:
            self.prose[block.container] += max(
                len(block.text) - 2 * block.link_chars, 0
            )
            self._wraps_content[block.container] |= block.heading == "h1"
        self.scores[:] = self.prose
        for node_id in range(n_containers - 1, ROOT_ID, -1):
            parent, _, tag, role = containers[node_id]
            if role in ROLE_PENALTIES:
                self._penalties[node_id] = ROLE_PENALTIES[role][
                    not self._wraps_content[node_id]
                ]
            weight = self._penalties[node_id] * (
                INHERITED_SHARE if tag in CONTAINER_TAGS else 1
            )
            self.scores[parent] += weight * self.scores[node_id]
            self.prose[parent] += self.prose[node_id]
            self._wraps_content[parent] |= (
                self._wraps_content[node_id] and role != ElementRole.INTRUSION
            )
        self._core = self._highest_scoring()
        self.best = None if self._core is None else self._widened(self._core)

    def companions(self, lead_id: int) -> list[int]:
        """Return the siblings of a container that are named as article parts or have a high enough prose score."""
        if lead_id == ROOT_ID or self.outline.containers[lead_id].tag in TAG_WEIGHTS:
            return []
        return [
            node_id
            for node_id in self._siblings(lead_id)
            if (role := self.outline.containers[node_id].role) not in ROLE_PENALTIES
            and self.scores[node_id]
            > (
                0
                if role == ElementRole.PART
                else COMPANION_SHARE * self.scores[lead_id]
            )
        ]

    def ballots(self) -> list[tuple]:
        """Return the page's path votes, plus the title and text hashes of each small named container in its content."""
        if self.best is None:
            return []
        outline = self.outline
        selected_ids = [self.best, *self.companions(self.best)]
        kinds = ["lead", *["companion"] * len(selected_ids)]
        votes = [
            (kind, outline.path(node_id), None, None)
            for kind, node_id in zip(kinds, selected_ids)
        ]
        blocks = self._blocks(selected_ids, ())
        blocks_by_node = {}
        for block in blocks:
            if (
                block.container not in selected_ids
                and "." in outline.containers[block.container].step
            ):
                blocks_by_node.setdefault(block.container, []).append(block)
        if not blocks_by_node:
            return votes
        title_hash = _hash_text(
            max(blocks, key=lambda block: (block.heading == "h1", len(block.text))).text
        )
        keys = outline.keys()
        half_length = sum(len(block.text) for block in blocks) / 2
        texts = {
            n: "\n".join(b.text for b in group)
            for n, group in blocks_by_node.items()
            if not all(b.heading for b in group)
        }
        return votes + [
            ("furniture", keys[n], title_hash, _hash_text(text))
            for n, text in texts.items()
            if len(text) < half_length
        ]

    def text(
        self, leads: Sequence[str], companions: Sequence[str], furniture: set[str]
    ) -> tuple[str, str | None]:
        """Return the text and path of the first of `leads` found in the page, falling back to `best`."""
        matched_ids = [
            node_id for node_id in map(self.outline.find, leads) if node_id is not None
        ]
        lead_id = matched_ids[0] if matched_ids else self.best
        if lead_id is None:
            return "", None
        sibling_ids = self.companions(lead_id)
        if matched_ids:
            voted_ids = set(map(self.outline.find, companions)).intersection(
                self._siblings(lead_id)
            )
            sibling_ids = [
                *voted_ids,
                *(
                    node_id
                    for node_id in sibling_ids
                    if self.outline.containers[node_id].role == ElementRole.PART
                ),
            ]
        return "\n".join(
            block.text for block in self._blocks([lead_id, *sibling_ids], furniture)
        ), self.outline.path(lead_id)

    def _siblings(self, node_id: int) -> list[int]:
        parent = self.outline.containers[node_id].parent
        return [
            n
            for n, other in enumerate(self.outline.containers)
            if other.parent == parent and n not in (node_id, ROOT_ID)
        ]

    def _highest_scoring(self) -> int | None:
        path_weights, weighted_scores = [], []
        for score, penalty, (parent, _, tag, _) in zip(
            self.scores, self._penalties, self.outline.containers
        ):
            path_weights.append(penalty * path_weights[parent] if path_weights else 1.0)
            weighted_scores.append(
                score
                * path_weights[-1]
                * TAG_WEIGHTS.get(tag, tag in CONTAINER_TAGS or tag in ("body", "form"))
            )
        if max(weighted_scores[1:], default=0) > weighted_scores[ROOT_ID] / 2 and all(
            block.container for block in self.outline.blocks
        ):
            # Votes for the root are discarded, so prefer a descendant when the root has no text of its own.
            weighted_scores[ROOT_ID] = 0
        best_id = max(range(len(weighted_scores)), key=weighted_scores.__getitem__)
        is_low_score = weighted_scores[best_id] <= min(
            BOILERPLATE_SCORE, 0.1 * self.prose[best_id]
        )
        if is_low_score and not any(
            path_weights[block.container] > 0.5
            for block in self._blocks([best_id], (), best_id)
        ):
            return None
        return best_id if weighted_scores[best_id] else None

    def _widened(self, core_id: int) -> int:
        """Expand a container to its enclosing article or main element, or else to a parent that holds its title."""
        containers = self.outline.containers
        lineage = self.outline.lineage(core_id)
        for tag in TAG_WEIGHTS:
            if enclosing_ids := [
                node_id for node_id in lineage if containers[node_id].tag == tag
            ]:
                return enclosing_ids[0]
        parent = containers[core_id].parent
        parent_headings = [
            block.heading for block in self.outline.blocks if block.container == parent
        ]
        return (
            parent
            if parent != ROOT_ID and parent_headings and all(parent_headings)
            else core_id
        )

    def _blocks(
        self,
        selected_ids: Sequence[int],
        furniture: Collection[str],
        core_id: int | None = None,
    ) -> list[Block]:
        """Return the selected containers' non-boilerplate blocks. Layout wrappers around the core content are kept."""
        outline = self.outline
        included_ids = set(selected_ids)
        core_lineage = set(
            outline.lineage((self._core if core_id is None else core_id) or ROOT_ID)
        )
        keys = outline.keys() if furniture else None
        for node_id, (parent, _, _, role) in enumerate(outline.containers):
            is_wrapper = (
                node_id in core_lineage
                and self._wraps_content[node_id]
                and role != ElementRole.INTRUSION
            )
            if (
                parent in included_ids
                and (role not in ROLE_PENALTIES or is_wrapper)
                and not (keys and keys[node_id] in furniture)
            ):
                included_ids.add(node_id)
        blocks = [block for block in outline.blocks if block.container in included_ids]
        if ROOT_ID in selected_ids:
            # With no container around the article, link density is the only way to filter out menus.
            return [block for block in blocks if 2 * block.link_chars < len(block.text)]
        return blocks


def main_text(
    html: str | None,
    leads: Sequence[str] | None = None,
    companions: Sequence[str] | None = None,
    furniture: Collection[str] | None = None,
) -> tuple[str, str | None]:
    """Return a page's main text and its source path, using the host's paths from `select_host_paths` if given."""
    return Page(html).text(leads or (), companions or (), set(furniture or ()))


def select_host_paths(
    pages_df: DataFrame,
    *,
    min_votes: int = MIN_VOTES,
    min_share: float = MIN_VOTE_SHARE,
) -> DataFrame:
    """Return each `host`'s `leads` and `companions` by descending votes, and its boilerplate path keys (`furniture`).

    A path needs at least `min_votes` votes and `min_share` of the host's voting pages, which bounds the list sizes.
    Boilerplate must also have at least `min_votes` distinct titles per distinct text. The root is never selected,
    because every page has it.
    """
    votes_udf = make_row_udf(
        pages_df.sparkSession, lambda html: Page(html).ballots(), _VOTES_SCHEMA
    )
    host_pages_df = pages_df.select(
        extract_host(col("url")).alias("host"), "html"
    ).where("host IS NOT NULL")
    is_repeated = (
        count_distinct("title") >= min_votes * count_distinct("saying")
    ).alias("is_repeated")
    vote_counts_df = materialize(
        host_pages_df.select("host", inline_outer(votes_udf("html")))
        .groupBy("host", "kind", "path")
        .agg(count("*").alias("votes"), is_repeated)
    )
    host_totals_df = (
        vote_counts_df.where("kind = 'lead'")
        .groupBy("host")
        .agg(F.sum("votes").alias("turnout"))
    )

    def collect_ranked_paths(kind: str) -> Column:
        return sort_array(
            collect_list(when(col("kind") == kind, struct(-col("votes"), "path")))
        ).path

    return (
        vote_counts_df.join(
            broadcast_if_small(host_totals_df, octet_length("host")), "host"
        )
        .where(
            (col("votes") >= min_votes) & (col("votes") >= min_share * col("turnout"))
        )
        .where("is_repeated AND path != 'body'")
        .groupBy("host")
        .agg(
            *(collect_ranked_paths(kind) for kind in ("lead", "companion", "furniture"))
        )
        .toDF("host", "leads", "companions", "furniture")
    )


def with_main_text(
    pages_df: DataFrame,
    *,
    min_votes: int = MIN_VOTES,
    min_share: float = MIN_VOTE_SHARE,
) -> DataFrame:
    """Add the main `text` (newline-separated blocks) and its source `path` to each page (`url`, `html`).

    A page with no host, or with none of its host's selected paths, falls back to its own best container. Null or empty
    html yields an empty string and a null path. Ties between paths are broken by byte order, and duplicate rows each
    vote. The new columns overwrite those of the same name; all others pass through, and empty input gives empty output.
    """
    extract_udf = make_row_udf(
        pages_df.sparkSession, main_text, "text string, path string"
    )

    def derive_text_columns(host_paths: Column) -> dict[str, Column]:
        result = extract_udf(
            "html", host_paths.leads, host_paths.companions, host_paths.furniture
        )
        return {"text": result.text, "path": result.path}

    host_paths_df = select_host_paths(
        pages_df, min_votes=min_votes, min_share=min_share
    ).withColumnRenamed("host", "key")
    row_bytes = octet_length(concat_ws(" ", *host_paths_df.columns))
    return join_lookup(
        pages_df,
        extract_host(col("url")),
        host_paths_df,
        derive_text_columns,
        row_bytes,
    )
