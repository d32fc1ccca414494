from caseloom.cli import main

main()
