from reviewsieve.queries.cli import main

main()
