"""Sources named by run-time settings, so that one job serves every environment."""

from __future__ import annotations

from configparser import ConfigParser

from cellnest import schemas
from cellnest.sources.feeds import ACTIVE_ACCOUNTS
from cellnest.sources.files import Source


def configured_sources(text: str) -> dict[str, Source]:
    """The source of each feed from INI text with one section a feed.

    A section gives the feed's ``table`` in the catalog, or its ``path`` and
    ``format`` (``parquet`` unless given, or ``csv``), and an SQL predicate
    ``where``.  A blank predicate passes every row; accounts without that
    setting are those with ``active_ind = 1``.
    """
    # Predicates may hold percent signs, which must stay as they are.
    settings = ConfigParser(interpolation=None)
    settings.read_string(text)
    if missing := schemas.FEEDS.keys() - settings.keys():
        raise ValueError(f"settings lack a section for {', '.join(sorted(missing))}")
    defaults = {"accounts": ACTIVE_ACCOUNTS}
    return {
        feed: Source(
            path=settings[feed].get("path"),
            table=settings[feed].get("table"),
            format=settings[feed].get("format", "parquet"),
            schema=schema,
            where=settings[feed].get("where", defaults.get(feed, "")),
        )
        for feed, schema in schemas.FEEDS.items()
    }
