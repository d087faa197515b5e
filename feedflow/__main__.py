from feedflow.cli import main

main()
