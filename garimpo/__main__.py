import sys

from garimpo.cli import main

sys.exit(main())
