"""Column expressions. None of them shuffles rows or runs Python on executors."""
