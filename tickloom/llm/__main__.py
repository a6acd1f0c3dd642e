from tickloom.cli import main
from tickloom.llm import queries

if __name__ == "__main__":
    main(areas=[queries])
