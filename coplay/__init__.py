"""Find games that are played together and use the results for ad targeting."""

from coplay.rules import WAVES, Rules

__all__ = ["WAVES", "Rules"]
