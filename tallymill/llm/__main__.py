"""Run one training-data plan on a folder of Parquet tables, and save its result."""

import argparse
from collections.abc import Sequence

from tallymill.llm import plans
from tallymill.session import build_session

PLANS = {
    plan.__name__: plan
    for plan in (
        plans.page_texts,
        plans.quality_rule_verdicts,
        plans.quality_scores,
        plans.toxicity_scores,
        plans.benchmark_leaks,
        plans.near_duplicate_components,
        plans.repeated_passage_removal,
        plans.source_mix,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the plan specified on the command line."""
    parser = argparse.ArgumentParser(
        prog="python -m tallymill.llm", description=__doc__
    )
    parser.add_argument("plan", choices=PLANS)
    parser.add_argument("data_dir", help="folder of tables named <table>.parquet")
    parser.add_argument("output_dir", help="new folder for the result, as Parquet")
    options = parser.parse_args(argv)
    PLANS[options.plan](build_session(), options.data_dir).write.parquet(
        options.output_dir
    )


if __name__ == "__main__":
    main()
