"""curata: Spark jobs for curating question/answer data and keeping a model-run ledger.

The library turns raw JSON Lines landings into Bronze/Silver/Gold layers, audits
datasets and scanned models, scores evaluation runs and derives reports from an
append-only ledger of run events.  Every job is a DataFrame transformation keyed
by dataset or run, so one Spark job handles every dataset and run at once.
"""

__all__ = ["session", "schemas"]
