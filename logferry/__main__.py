import sys

from logferry.cli import main

sys.exit(main())
