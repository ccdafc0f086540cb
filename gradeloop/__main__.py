"""Entry point for `python -m gradeloop` and for `spark-submit`."""

from gradeloop.cli import main

if __name__ == "__main__":
    main()
