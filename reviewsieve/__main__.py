from reviewsieve.cli import main

main()
