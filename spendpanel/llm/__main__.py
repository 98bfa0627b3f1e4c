"""Run one corpus job and show or save its result."""

import argparse

from spendpanel.llm.jobs import JOBS
from spendpanel.session import build_session


def main() -> None:
    """Run the job specified on the command line."""
    jobs_by_name = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(prog="spendpanel.llm", description=__doc__)
    parser.add_argument("job", choices=jobs_by_name)
    parser.add_argument("data_dir", help="folder of input tables")
    parser.add_argument("--save", help="write the result to this new Parquet folder")
    options = parser.parse_args()
    result = jobs_by_name[options.job](build_session(), options.data_dir)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show()


if __name__ == "__main__":
    main()
