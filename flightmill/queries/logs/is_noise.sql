contains(line, ' INFO ') OR contains(line, ' WARN ') OR starts_with(line, 'SLF4J')
