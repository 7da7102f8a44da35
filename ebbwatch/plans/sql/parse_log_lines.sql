-- Every delivered line as a typed event.
{{parsed_lines}}
