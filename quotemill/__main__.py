from quotemill.cli import main

main()
