from lapsewatch.cli import main

main()
