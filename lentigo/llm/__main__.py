"""``python -m lentigo.llm JOB --data-dir DIR``: run one corpus job."""

from lentigo.cli import add_run_options, execute, find_jobs, create_base_parser
from lentigo.llm import jobs

if __name__ == "__main__":
    parser = create_base_parser(__package__, __doc__)
    add_run_options(parser, find_jobs([jobs]))
    execute(parser)
