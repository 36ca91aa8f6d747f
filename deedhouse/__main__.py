from deedhouse.cli import main

main()
