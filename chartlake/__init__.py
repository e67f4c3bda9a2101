"""chartlake: Spark jobs for daily charts of trending videos.

The library ingests landed API items and CSV exports into one
country-partitioned snapshot table, labels videos against per-country
median thresholds, derives text, channel and numeric features, answers the
dashboard's questions and trains, saves and applies a stacked classifier
that scores each video's chance to trend.  Every job is a DataFrame plan:
Catalyst prunes, pushes down and plans the shuffles.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
