from courselake.cli import main

main()
