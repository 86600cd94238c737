from dryspell.cli import main

main()
