"""Given names of English, German, French, Spanish and Russian by script and gender."""

from __future__ import annotations

_LATIN_F = """
Abigail Adele Adriana Agnes Agnès Aisha Alejandra Alexandra Alice Alicia Alison Amanda Amber Amelia Amélie Amy Ana Anaïs Andrea
Angela Angelika Anja Anita Anke Ann Anna Anne Annette Annie Antje Antonia Ashley Astrid Audrey Aurélie Ava Barbara Beatrice Beatriz
Béatrice Bernadette Beth Bettina Betty Beverly Birgit Blanca Brenda Brigitte Britta Camille Carla Carmen Carol Caroline Carolyn
Catalina Caterina Catherine Cécile Céline Chantal Charlotte Cheryl Chloe Chloé Christa Christiane Christina Christine Cindy Clara
Claire Claudia Colette Concepción Consuelo Corinne Cornelia Cristina Cynthia Dagmar Daniela Danielle Deborah Debra Delphine Denise
Diana Diane Dolores Donna Doris Dorothea Dorothy Edith Eileen Elena Eleanor Élodie Elfriede Elisa Elisabeth Élisabeth Elizabeth Elke
Ella Ellen Elsa Elsbeth Emilia Emily Émilie Emma Erica Erika Esperanza Esther Eva Evelyn Fatima Fátima Florence Françoise Franziska
Frieda Gabriela Gabriele Gabrielle Geneviève Gerda Gertrud Gisela Gloria Greta Gudrun Guadalupe Hannah Hanna Heather Heidi Heike
Helen Helena Helga Hélène Henriette Hildegard Ilse Inés Inès Inge Ingeborg Ingrid Irene Irmgard Isabel Isabella Isabelle Jacqueline
Jana Jane Janet Janice Jasmin Jeanne Jennifer Jessica Joan Joanna Josefina Joséphine Joyce Juana Judith Judy Julia Juliane Julie
Juliette Justine Jutta Karen Karin Karina Katharina Katherine Kathleen Kathrin Katja Katrin Kelly Kerstin Kimberly Kirsten Klara
Lara Laura Lauren Laurence Léa Lena Leonie Leticia Lieselotte Lina Linda Lisa Lola Lorena Louise Lourdes Lucia Lucía Lucie Lucy
Luisa Luise Lydia Madeleine Madison Magdalena Manon Manuela Marcela Margaret Margarete Margarita Margot Marguerite María Maria
Mariana Marianne Marie Marilyn Marina Marine Marion Marisol Marlene Marta Martha Martina Martine Mary Mathilde Megan Melanie Mélanie
Melissa Mercedes Mia Michelle Mireille Miriam Mónica Monica Monika Monique Montserrat Nadia Nadine Nancy Natalia Natalie Nathalie
Nicole Nina Noelia Nora Nuria Odile Olivia Pamela Paloma Patricia Paula Pauline Petra Phyllis Pilar Rachel Raquel Rebecca Regina
Renate Renée Rita Roberta Rocío Rosa Rosario Rosemarie Rosemary Ruth Sabine Sabrina Samantha Sandra Sandrine Sara Sarah Séverine
Sharon Shirley Sibylle Silke Silvia Simone Sofía Sofia Sonia Sonja Sophia Sophie Stefanie Stephanie Stéphanie Susan Susana Susanne
Sylvia Sylvie Tamara Tanja Teresa Theresa Thérèse Ulrike Ursula Valentina Valérie Vanessa Vera Verena Verónica Veronica Véronique
Victoria Virginia Virginie Viviane Waltraud Wendy Ximena Yolanda Yvette Yvonne Zoe Zoé
"""
_LATIN_M = """
Aaron Adam Adolfo Adrian Adrián Adrien Alain Alan Albert Alberto Alejandro Alex Alexander Alexandre Alexis Alfonso Alfred Alfredo
Álvaro Andrés Andre André Andreas Andrew Ángel Anthony Antoine Anton Antonio Armando Arnaud Arnold Arthur Arturo Axel Baptiste
Bastien Benedikt Benjamin Benjamín Benoît Bernard Bernd Bernhard Bertrand Björn Brandon Brian Bruce Bruno Bryan Carl Carlos César
Charles Christian Christoph Christophe Christopher Claude Claus Clemens Clément Craig Cristian Cyril Damien Daniel Dave David Dennis
Denis Derek Detlef Didier Diego Dieter Dietmar Dirk Dominik Dominique Donald Douglas Dylan Eberhard Eduardo Edward Edwin Emil Émile
Emilio Emmanuel Enrique Eric Éric Erich Erik Ernesto Ernst Esteban Étienne Eugen Eugene Fabian Fabien Fabrice Felipe Felix Félix
Fernando Florian Francis Francisco Franck François Frank Franz Fred Frédéric Friedrich Fritz Gabriel Gary Geoffrey Georg George
Georges Gerald Gérard Gerd Gerhard Germán Gilbert Gilles Gonzalo Gordon Greg Gregor Gregory Grégory Guido Guillaume Guillermo
Günter Günther Gustav Gustavo Guy Hans Harald Harold Harry Hartmut Héctor Heinrich Heinz Helmut Henri Henry Herbert Hermann Hervé
Holger Horst Howard Hubert Hugo Ian Ignacio Isaac Iván Jack Jacob Jacques Jaime Jakob James Jan Jason Javier Jean Jeff Jeffrey Jens
Jeremy Jérôme Jerry Jesse Jesús Jim Joachim Joaquín Jochen Joe Joel Joël Johann Johannes John Jonas Jonathan Jordan Jorge Jörg José
Josef Joseph Joshua Juan Jules Julian Julián Julien Julio Jürgen Justin Kai Karl Keith Kenneth Kevin Klaus Konrad Kurt Kyle Larry
Lars Laurent Lawrence Leo Léon Leon Leonard Leonardo Lorenzo Lothar Louis Luc Lucas Ludovic Ludwig Luis Lukas Lutz Manfred Manuel
Marc Marcel Marco Marcos Marcus Mario Mark Markus Martin Martín Mateo Mathieu Matthew Matthias Matthieu Maurice Mauricio Max
Maxime Maximilian Michael Michel Miguel Mike Mohamed Mohammed Moritz Nathan Nicholas Nicolas Nicolás Niklas Noah Norbert Olaf Oliver
Olivier Óscar Oscar Oskar Otto Pablo Pascal Patrice Patrick Patricio Paul Pedro Peter Philip Philipp Philippe Pierre Quentin Rafael
Rainer Ralf Ralph Ramón Raphaël Raúl Raymond Reinhard Rémi René Ricardo Richard Robert Roberto Rodrigo Roger Roland Rolf Romain Roman
Ronald Rubén Rudolf Rüdiger Russell Ryan Salvador Samuel Santiago Scott Sean Sébastien Sebastian Sebastián Serge Sergio Siegfried
Simon Simón Stefan Stephan Stéphane Stephen Steve Steven Sven Sylvain Terry Théo Theodor Theodore Thierry Thomas Thorsten Tim
Timothy Tobias Tom Tomás Torsten Tyler Udo Ulrich Uwe Valentin Vicente Víctor Victor Vincent Volker Walter Wayne Werner Wilhelm
William Wolfgang Xavier Yann Yannick Yves Zachary
"""
_CYRILLIC_F = """
Алина Алла Анастасия Анна Антонина Валентина Валерия Варвара Вера Вероника Виктория Галина Дарья Евгения Екатерина Елена Елизавета
Зинаида Зоя Инна Ирина Кристина Ксения Лариса Лидия Любовь Людмила Маргарита Марина Мария Надежда Наталия Наталья Нина Оксана Ольга
Полина Раиса Светлана София Софья Тамара Татьяна Юлия Яна
"""
_CYRILLIC_M = """
Александр Алексей Анатолий Андрей Антон Аркадий Артём Борис Вадим Валентин Валерий Василий Виктор Виталий Владимир Владислав
Всеволод Вячеслав Геннадий Георгий Григорий Даниил Денис Дмитрий Евгений Егор Иван Игорь Илья Кирилл Константин Леонид Максим
Матвей Михаил Никита Николай Олег Павел Пётр Роман Руслан Семён Сергей Станислав Степан Тимофей Фёдор Юрий Яков Ярослав
"""

GIVEN_NAMES = {
    ("latin", "f"): _LATIN_F.split(),
    ("latin", "m"): _LATIN_M.split(),
    ("cyrillic", "f"): _CYRILLIC_F.split(),
    ("cyrillic", "m"): _CYRILLIC_M.split(),
}
